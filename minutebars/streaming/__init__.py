"""Structured Streaming jobs over the live feed, executed trades and incoming files.

The feed is delivered at least once, out of order, and with corrections to days that are months old.
A watermark would drop some of those messages depending on batch boundaries, while keeping every bar
in the state store would cause unbounded state growth. Only jobs whose state is one row per ticker
therefore use the state store. The others append each batch to an on-disk journal and recompute only
the affected time slots. In both cases, results are unaffected by batching, redeliveries and
restarts.
"""
