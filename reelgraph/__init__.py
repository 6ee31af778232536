"""Ratings analytics, recommenders and graph communities on Spark DataFrames."""

__version__ = "0.1.0"
