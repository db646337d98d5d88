"""Load, maintain and report on a table of dated, geolocated conflict events with PySpark."""

__version__ = "0.3.0"
