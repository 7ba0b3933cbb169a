"""Approximate aggregations with stated error bounds, based on sketches and samples."""
