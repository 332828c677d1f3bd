"""reelhouse: a Spark-native warehouse pipeline for a film-rental chain.

Loads operational tables into a date-partitioned Parquet lake, models them as
a star schema (customer, staff, store, movie and calendar dimensions and a
sales fact), publishes the result as catalog tables with safe reruns, and
runs the chain's reports, audits and streaming jobs on the same tables.
"""

__version__ = "0.1.0"
