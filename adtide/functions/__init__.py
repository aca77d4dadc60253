"""Column-level helpers: exact ratios, date grids and typed casts."""
