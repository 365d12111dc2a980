"""Segment-based marketing: audience selection, cross-sell analysis and campaign measurement."""
