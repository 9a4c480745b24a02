"""Housing, labor, permit and sales analytics for metro areas, on Apache Spark."""

__version__ = "0.1.0"
