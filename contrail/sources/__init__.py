"""Readers for broker topics and lake tables."""
