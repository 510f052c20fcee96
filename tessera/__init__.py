"""tessera: composable PySpark operators for web-log, country and airport, air-quality,
page-graph and market-data analytics.

Every operator is a plain function from DataFrames to a DataFrame, built from native
Spark expressions so that Catalyst can prune, push down and pipeline it. Streaming
transforms accept batch and streaming frames alike.
"""

__all__ = ["session"]
