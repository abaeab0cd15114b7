"""DataFrame operators: each takes lazy DataFrames and returns a lazy DataFrame."""
