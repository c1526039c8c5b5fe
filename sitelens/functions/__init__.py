"""Column-level helpers: UTC calendar fields, URL parts, width bands, text."""
