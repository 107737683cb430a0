"""Serve bar and trade requests, either individually or in batch from a request table."""
