"""Jobs that analyze past runs and their service responses."""
