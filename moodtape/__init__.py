"""Compare cryptocurrency forum sentiment with coin prices using Apache Spark."""

__version__ = "0.1.0"
