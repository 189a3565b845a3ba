"""Source table readers and result storage."""
