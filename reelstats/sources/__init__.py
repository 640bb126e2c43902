"""Reading sources and writing published tables."""
