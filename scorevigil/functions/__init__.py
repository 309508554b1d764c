"""Row-level expression builders.

Each builder takes and returns Spark SQL strings for use with ``selectExpr``, ``where`` or ``F.expr``.
All expressions run in the JVM and are independent of the session time zone.
"""
