"""Batch jobs. Each takes a session and a folder of input tables, and returns a DataFrame.

Jobs that write also take `out_dir`; without one they write to a new folder in the shared scratch space.
The model tables are `model_cells` and `model_dictionary`, which hold the model in service.
A module `x_sql` restates the jobs of module `x` in DuckDB SQL, as an independent check.
"""
