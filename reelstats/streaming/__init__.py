"""Structured Streaming jobs: CSV files arriving in a folder, and live aggregates with checkpointed state."""
