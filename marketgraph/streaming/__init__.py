"""Structured Streaming jobs. Each keeps its own checkpoint and can be restarted at any point."""
