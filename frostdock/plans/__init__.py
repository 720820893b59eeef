"""Business logic, organized as one package per domain.

In each package, ``queries`` contains predefined queries that take ``(spark, data_dir)``, and
``sql`` contains the equivalent DuckDB SQL used as a reference in tests. The other modules contain
the transformations and the jobs that write their results.
"""
