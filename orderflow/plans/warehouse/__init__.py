"""Warehouse load jobs: the sales fact table, its dimensions and document exports."""
