"""Spark SQL expression builders.

They take and return SQL strings, so they can be nested and passed directly to ``selectExpr``, ``where`` or ``F.expr``.
"""
