"""Ready-made queries over a dataset: functions of a session and a folder of Parquet tables.

Where SQL can state a query's result, a ``*_SQL`` constant follows the function. It is written for
DuckDB, as plainly as possible and with no regard for scale, and the tests hold the query to it.
"""
