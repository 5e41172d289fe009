"""Jobs and reports on delivered ZIP packages."""
