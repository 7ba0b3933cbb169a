"""Machine learning models trained on orders and change feeds.

Predictive jobs train on historical data, score a later period, and store the predictions alongside
a single-row `*_metrics` table that compares the model with a simple baseline.
"""
