"""Churn and spend forecasting from online-game logs, on Apache Spark."""

__version__ = "0.1.0"
