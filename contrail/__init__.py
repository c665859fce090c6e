"""contrail: airline booking feeds as Spark jobs.

Booking topics from several airlines are decoded, filtered to upcoming
flights, merged into one flight stream, upserted into lake tables and
rolled up into cumulative per-flyer statistics over event-time windows.
Every operator is a plain ``DataFrame -> DataFrame`` function, so the same
code runs on bounded tables and on Structured Streaming sources.
"""
