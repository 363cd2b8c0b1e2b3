"""Streaming counts, property graphs and analytics for marketplace events, on PySpark."""
