"""Spark ML prediction and clustering models that help prioritise care work."""
