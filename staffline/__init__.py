"""Spark jobs that load, protect and analyse workforce data.

The library works on three tables (departments, jobs, hired_employees) and the
raw material they are built from: landed CSV lines, load and landing manifests,
schema descriptors and batch-insert requests. Every operator takes and returns
DataFrames; jobs in :mod:`staffline.plans` read inputs from a folder and write
their targets under a workspace folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
