"""Batch and streaming analytics for street-level police incident data, on Spark DataFrames."""
