"""Streaming jobs that incrementally update tables as decisions, loans and fraud reasons arrive.

Fraud data arrives hours to months late and may contain duplicates, so no job uses a watermark. Late rows are
never dropped, and results depend only on which rows have arrived, not on arrival order or batch boundaries.
"""
