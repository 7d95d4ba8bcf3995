"""Scalar functions implemented as Spark SQL expressions.

Each function takes a SQL string, usually a column name, and returns one for use in ``selectExpr``,
``where`` or ``F.expr``. A SQL string needs a single JVM call, whereas the ``Column`` API needs
several per operator, which adds up to seconds across the 20 typed columns of a prepared table.

Malformed input returns null instead of raising an error, regardless of ANSI mode.
"""
