"""Tallyhouse: load retail feeds into a star-schema warehouse and run analytics with Apache Spark."""

__version__ = "0.1.0"
