"""roadlens: road-accident analytics on Spark.

Reads landed highway-accident export rows (or the raw export files), cleans
them, normalizes them into a validated twelve-table relational model stored as
Parquet, and computes the dashboard's reports, map layers, audits and models
as DataFrame jobs.
"""

__version__ = "0.1.0"
