"""Rating analytics on Spark: splits, profiles, additive effect models and their evaluation."""

__version__ = "0.1.0"
