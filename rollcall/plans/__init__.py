"""Jobs and reports over a table location."""
