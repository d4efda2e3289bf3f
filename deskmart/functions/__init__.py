"""Row-level expressions that use only Spark built-in functions.

Helpers named ``*_sql`` return SQL strings, because the staging models are also published as catalog views.
"""
