"""Customer retention: cohorts, time to second order, and the effect of the first review."""
