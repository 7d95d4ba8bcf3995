"""Source table readers and shared storage for job output."""
