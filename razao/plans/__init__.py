"""Whole jobs composed from the operators, sources and sinks."""
