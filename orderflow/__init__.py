"""Spark jobs that generate, modify, replicate, audit and analyse an order-entry database."""

from orderflow.session import build_session
from orderflow.sources.publish import write_tables
from orderflow.sources.tables import load_tables

__all__ = ["build_session", "load_tables", "write_tables"]
