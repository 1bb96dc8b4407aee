"""Jobs that transform raw feeds into master tables, the modelling cohort and lookup artefacts."""
