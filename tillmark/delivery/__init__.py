"""Analyze where late deliveries occur and how they affect reviews."""
