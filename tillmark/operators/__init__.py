"""Domain-independent DataFrame operators: joins, ranking, distributions and reshaping."""
