"""Predefined queries over a directory of Parquet tables. Each takes a SparkSession and the directory path.

The tables are ``training_log``, ``scoring_log``, ``log_uploads``, ``validation_scores``, ``detectors``,
``fold_models`` and ``tree_nodes``. Queries write any output to a new path in the shared checkpoint
directory. The ``*_sql`` modules provide reference implementations in plain DuckDB SQL for the tests.
"""
