"""Jobs and reports on the claims that providers bill against the dictionaries."""
