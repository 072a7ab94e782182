"""Forecourt: a warehouse of daily filling-station prices, built from Spark jobs."""

__version__ = "0.1.0"
