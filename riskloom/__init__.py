"""Credit-risk analytics on Spark: profiling, features, models, scoring and drift monitoring."""

__version__ = "0.1.0"
