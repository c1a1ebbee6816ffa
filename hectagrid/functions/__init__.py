"""Row-level scalar expressions that require no shuffle.

Most functions here take and return Spark SQL strings, for ``selectExpr``, ``where`` and ``expr``.
This keeps geometry expressions readable, and each takes one JVM call instead of hundreds.
Literals are only interpolated through ``double`` and ``text``, which prevents SQL injection.
"""
