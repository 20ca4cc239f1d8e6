"""End-to-end plans of the study, and one query function per result table.

Query functions take ``(spark, base)`` where ``base`` is the folder holding
the input tables as ``<name>.parquet``, and return a lazy DataFrame.
"""
