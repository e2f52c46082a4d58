"""Spark ML models trained on ticket history. Each is evaluated on tickets created after its training period."""
