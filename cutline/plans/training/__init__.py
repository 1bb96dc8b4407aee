"""Jobs that prepare features and train, validate and store models."""
