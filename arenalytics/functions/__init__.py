"""Column-level helpers; each returns a Column built from built-in expressions."""
