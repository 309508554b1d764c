"""Batch jobs that write output. Each is safe to rerun after an interruption, with no cleanup.

If no output location is given, a job writes to a new directory under ``spark.checkpoint.dir``.
"""
