"""Jobs that compose the operators: warehouse models and corpus analyses.

Each job function takes ``(spark, root)`` where ``root`` is the folder holding
the landed tables as ``<root>/<table>.parquet``.
"""
