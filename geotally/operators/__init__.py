"""The data work, grouped by subject; every function returns a lazy DataFrame."""
