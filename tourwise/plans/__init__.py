"""Flats, marts, loads and refresh cycles composed from the operators."""
