"""A Spark lakehouse for cryptocurrency quotes: API responses, message topic, bronze/silver/gold layers and reports."""

__version__ = "0.1.0"
