"""Analyze the drivers of movie profitability with Spark.

Jobs are defined in ``plans`` and ``streaming``. They build on ``sources`` (I/O), ``functions``
(scalar expressions), ``operators`` (DataFrame transformations) and ``models`` (fitted stages).
"""
