"""Jobs that read the fleet tables, compose operators and store results."""
