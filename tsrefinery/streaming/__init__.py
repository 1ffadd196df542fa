"""Structured Streaming jobs over landed data files (see :mod:`tsrefinery.streaming.jobs`)."""
