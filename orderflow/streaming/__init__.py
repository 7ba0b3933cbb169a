"""Structured Streaming jobs over the change feeds.

The feeds contain duplicates and rows that arrive days late, and no change may be lost. A watermark
would drop late rows, and Spark's state store would grow unbounded without one. These jobs therefore
keep their state in Parquet tables, which each micro-batch publishes atomically with its results.
"""
