"""Named queries: functions that take ``(spark, data_dir)`` and return one DataFrame.

``data_dir`` holds the site's tables as ``<name>.parquet``. A query that wraps a job writes the job's output to a
scratch store and reads it back, so the input is never modified. Each module has a ``*_sql`` counterpart with
straightforward reference implementations in DuckDB SQL; the tests compare the results of the two.
"""
