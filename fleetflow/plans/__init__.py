"""Plan building blocks (ordered per-key work) and whole jobs."""
