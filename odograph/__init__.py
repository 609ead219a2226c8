"""Odograph: ingestion and analysis of geolocated trips on Apache Spark."""

__version__ = "0.1.0"
