"""NumPy routines that a task applies to one bounded portion of rows."""
