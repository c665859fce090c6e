"""Structured Streaming forms of the jobs: dedupe, sinks, running totals and runners."""
