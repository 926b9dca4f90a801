"""Jobs that tie operators to storage, and the query entry points."""
