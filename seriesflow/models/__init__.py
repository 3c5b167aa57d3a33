"""Statistical models. Spark scans and aggregates the data; only model parameters are collected to the driver."""
