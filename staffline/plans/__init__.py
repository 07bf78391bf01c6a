"""Jobs: each reads its inputs from a folder of tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
pins the session to UTC and leaves execution to Catalyst. Jobs that write
tables take a ``workspace`` folder (a fresh one under the shared checkpoint
folder by default).
"""
