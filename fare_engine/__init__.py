"""Airline fare analytics on Spark: from a raw CSV feed to a fact table, KPI tables and a fare model."""

__version__ = "0.1.0"
