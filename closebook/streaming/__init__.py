"""Structured Streaming jobs that incrementally update stored tables as rows and files arrive.

Ledger lines can arrive months late and must still be counted, so operator state cannot be bounded by a watermark.
These jobs keep their state in stored tables instead, where retaining old months adds no processing cost,
and commit each micro-batch's changes atomically with its batch ID.
"""
