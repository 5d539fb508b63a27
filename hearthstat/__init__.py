"""Spark jobs for analysing housing prices and rents by region and over time."""

__version__ = "0.1.0"
