"""Holdfast: churn prediction and retention planning for subscription services, on Spark."""

__version__ = "0.1.0"
