"""Structured Streaming jobs that incrementally update result tables as data arrives.

Rows may be duplicated or arrive arbitrarily late, so a watermark cannot bound the state. State is
therefore kept in sorted, self-compacting tables that each micro-batch reads selectively, rather
than in the executor state store. Each job checkpoints to its output directory, so restarting it
with the same directory resumes processing without losing or duplicating rows.
"""
