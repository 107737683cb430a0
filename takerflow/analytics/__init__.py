"""Read-only reports on the collector, stored bars and taker flow."""
