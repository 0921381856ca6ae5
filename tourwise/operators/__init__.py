"""Table-level building blocks, free of tour-specific knowledge."""
