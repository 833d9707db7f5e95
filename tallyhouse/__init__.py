"""Inventory management, pricing and sales analytics for a retail chain, on Apache Spark."""

__version__ = "0.1.0"
