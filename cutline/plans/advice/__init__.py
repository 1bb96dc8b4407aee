"""Jobs that process applicants' advice requests and build the display data for each programme."""
