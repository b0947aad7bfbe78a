"""Readers and writers for input tables, search pages, the live feed, pair files, models and scratch storage."""
