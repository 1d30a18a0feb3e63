"""Whole jobs. Each takes input and output locations and writes named folders below the latter."""
