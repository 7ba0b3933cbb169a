"""Bulk table maintenance: pricing, keyed updates, imports and purges."""
