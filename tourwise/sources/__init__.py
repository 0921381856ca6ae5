"""Readers for the source tables and the sinks the jobs write through."""
