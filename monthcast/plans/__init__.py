"""Jobs of (spark, root) that read the stored tables and return a DataFrame."""
