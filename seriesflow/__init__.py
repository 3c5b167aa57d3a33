"""Load, validate and analyse economic time series for multiple economies with Apache Spark.

An *entity* is an economy, a *pair* is an (entity, series) combination, and a *fact* is a pair's value on a given
date. The *indicator view* has one row per entity and date, with a column for each headline measure.
"""

__version__ = "0.1.0"
