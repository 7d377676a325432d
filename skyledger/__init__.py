"""skyledger: flight-operations analytics on Apache Spark.

Reads flight, airport, fleet and status-feed records, reconciles differing
flight layouts, builds a flight fact table under a lenient or a strict profile,
publishes carrier, route and airport summaries and answers report, quality,
network, streaming and model queries. Every operator is a function over Spark
DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
