"""Retail analytics and table maintenance on Spark."""
