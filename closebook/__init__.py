"""Month-end financial close and variance analysis on Apache Spark."""

__version__ = "0.1.0"
