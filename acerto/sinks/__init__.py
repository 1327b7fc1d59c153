"""Sinks: fully overwritten results and tables updated incrementally by batch."""
