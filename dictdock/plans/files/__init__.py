"""Jobs and reports for XML and DBF dictionaries delivered as standalone files."""
