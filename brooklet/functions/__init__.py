"""Column-level helpers: parsing, text cleanup, money and guarded per-row functions."""
