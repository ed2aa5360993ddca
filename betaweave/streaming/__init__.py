"""Restartable Structured Streaming ingests."""
