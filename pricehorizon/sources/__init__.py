"""Readers and writers for input tables, CSV directories, delivered files and updatable tables."""
