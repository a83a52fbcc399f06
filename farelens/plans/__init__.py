"""Jobs over a data root: each function takes (spark, root) and returns a DataFrame."""
