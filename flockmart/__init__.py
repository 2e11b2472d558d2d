"""A star-schema warehouse for congregation membership data, built with PySpark."""

__version__ = "0.1.0"
