"""Jobs that connect operators to stored tables: landing, rebuilds, quality checks and refreshes."""
