"""Batch jobs. Each reads from one location, publishes atomically to another, and is safe to rerun."""
