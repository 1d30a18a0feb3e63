"""Structured Streaming jobs that incrementally update stored tables.

Corrections may arrive years late and must not be dropped, so no stream sets a watermark. Each
stream reuses the batch operators to recompute only the rows affected by a micro-batch, so its
output is independent of arrival order, batch boundaries and restarts.
"""
