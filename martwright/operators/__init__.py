"""DataFrame operators: dimensions, keys, the fact, quality checks, reports and profiles."""
