"""Predefined jobs over the review, support, tutoring and chat tables. Each module lists its jobs in ``__all__``.

A job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. Models are offline by default, so any job can be dry-run at no cost.

The ``*_sql`` modules define the expected dry-run results in DuckDB SQL, for tests to compare against.
"""
