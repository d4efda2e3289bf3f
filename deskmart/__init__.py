"""Spark jobs for support-desk analytics on an investment platform.

A subpackage's ``jobs`` module exposes functions with the signature ``(spark, source_dir, ...)``. Its
sibling modules contain the DataFrame transformations those jobs use.
"""

__version__ = "0.1.0"
