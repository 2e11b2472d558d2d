"""Data quality checks for the source before a load and the warehouse after it."""
