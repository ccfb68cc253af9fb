"""Spark ML models trained on activity history."""
