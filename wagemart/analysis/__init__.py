"""Statistical analysis of the rankings: pay distributions, rank uncertainty and pay drivers."""
