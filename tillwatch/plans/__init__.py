"""Batch jobs and analyses, organized by domain.

Each module contains DataFrame transformations, each paired with a named query
``(spark, data_dir, settings)`` that runs it on a directory of input tables. Each domain's
``definitions`` module contains equivalent DuckDB SQL, which the tests use as a reference.
"""
