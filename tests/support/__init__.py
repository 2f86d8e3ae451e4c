"""Helpers that build test data and compute expected results independently of the library."""
