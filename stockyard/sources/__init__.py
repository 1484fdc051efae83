"""Readers for the feeds, the saved API responses and CSV deliveries."""
