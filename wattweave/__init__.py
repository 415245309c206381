"""Spark jobs for hourly electricity data from prosumers (customers who both consume and produce power)."""

__version__ = "0.1.0"
