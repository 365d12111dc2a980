"""Raw table profiling: size, missing values, key cardinality, date coverage and order value distribution."""
