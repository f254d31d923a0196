"""Batch jobs and queries.

Each takes a session and a data folder and returns a DataFrame. Those that write also take
``out_dir``; see :meth:`lawloom.sources.warehouse.Warehouse.for_job`. A module ending in ``_sql``
states the results of its neighbour in DuckDB SQL, for the tests to compare with.
"""
