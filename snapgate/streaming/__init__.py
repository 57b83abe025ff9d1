"""Run facts consumed as a stream."""
