"""Data quality audits for the tables and their change feeds."""
