"""Build, validate and query a dimensional sales warehouse with PySpark."""

__version__ = "0.1.0"
