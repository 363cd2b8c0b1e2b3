"""Skew-resistant joins, rankings, running totals and set overlaps."""
