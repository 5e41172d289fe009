"""Jobs and reports on the stored audit manifest."""
