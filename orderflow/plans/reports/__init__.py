"""Exact sales and fulfilment reports."""
