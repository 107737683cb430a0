"""Taker flow models, trained with Spark ML and persisted to files."""
