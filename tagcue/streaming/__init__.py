"""Structured Streaming jobs. Each consists of a `StreamJob` and a function that replays a table through it.

The function processes files that have arrived since its last call with the same `out_dir` and returns the
cumulative output. To run a job continuously, call its `start` method with a trigger interval.
Each `x_sql` module holds DuckDB reference queries that independently validate the final results of module `x`.
"""
