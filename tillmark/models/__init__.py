"""Models for validating the rule-based segments, targeting offers and estimating delivery times."""
