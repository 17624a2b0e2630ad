"""marquee: a Spark-native movie-catalogue warehouse.

Raw movie feeds, attribute lists, rating documents and cached lookup answers
are cleaned, modelled into an eleven-table star schema, loaded into Parquet or
JDBC warehouses, profiled for quality and reported on, all as Spark DataFrame
plans.  Operators are plain functions from DataFrames to DataFrames; the jobs
in :mod:`marquee.plans` compose them.
"""

__version__ = "0.1.0"
