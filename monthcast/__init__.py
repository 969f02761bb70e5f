"""monthcast: analysis and predictioning of many monthly price series on Spark.

Every operator takes and returns a Spark DataFrame.  Preparation and most
statistics are column expressions and windows partitioned by the series key;
iterative model fits (SARIMA, GARCH, LSTM) run as grouped pandas jobs, one
task per group of series, with small NumPy solvers private to the job.
"""

SERIES_KEYS = ["country", "market", "product", "unit"]

__all__ = ["SERIES_KEYS"]
