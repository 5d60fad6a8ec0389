"""Streaming queries that update tables incrementally as bronze rows arrive.

Rows can arrive months late and must not be dropped, so no stream uses a watermark. State is kept per
key instead, and every micro-batch write is idempotent.
"""
