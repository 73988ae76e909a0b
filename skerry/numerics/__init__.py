"""NumPy routines that operate on a single bounded block of rows or a fixed-size summary."""
