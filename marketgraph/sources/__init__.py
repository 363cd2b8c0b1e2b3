"""Readers for the stored tables and the landing folder, and replay of tables as streams."""
