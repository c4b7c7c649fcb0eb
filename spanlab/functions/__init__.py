"""Row-level column expressions and vectorized functions."""
