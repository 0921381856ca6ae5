"""Structured Streaming versions of the loads: current state kept by a stateful aggregation,
the extract cleansed as a stream into the raw layer, and the refresh cycle run per micro-batch."""
