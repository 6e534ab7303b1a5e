"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables also accept
an ``output_dir``; if it is omitted, they write to scratch storage that lasts for the lifetime of the application.
"""
