"""DataFrame operators over monthly panels: preparation, splits, statistics, summaries."""
