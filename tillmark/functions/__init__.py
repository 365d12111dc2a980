"""Scalar and aggregate expression builders that use only Spark built-in functions.

Each takes column names or SQL expressions and returns a Spark SQL string for ``selectExpr``, ``where``,
``F.expr`` or :func:`~tillmark.functions.expressions.named_columns`. A SQL string needs a single Py4J call,
whereas building a ``Column`` tree over a wide table takes thousands.
"""
