"""Retail analytics and purchase prediction on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``features`` contain DataFrame transformations,
``models`` fits and applies classifiers, and ``sources`` reads and writes tables. The runnable jobs that
tie these together are in ``plans`` (batch) and ``streaming``.
"""
