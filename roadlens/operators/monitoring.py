"""Monitoring of landing batches: volumes, copies and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import ISO_DATE, strip_ws

LATE_AFTER_DAYS = 30


def readable_date(c: str) -> F.Column:
    """The stripped text as an ISO date, null when it is not one."""
    s = strip_ws(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def late_arrivals(landed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing batch: lines, distinct lines, late lines and arrival span.

    A line is late when its accident date is more than ``days`` days before
    the UTC date it landed. Aggregates first per (batch, line), which
    collapses exact copies map-side, then per batch; neither step gathers a
    whole batch in one task.
    """
    d = readable_date("data_inversa")
    arrived = F.floor(F.unix_micros("received_at") / 86_400_000_000)  # the UTC day, whatever the session's time zone
    late = arrived - F.unix_date(d) > F.lit(days)
    per_line = landed.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("source_file").alias("source_file"),
        F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("late"),
        F.min(d).alias("accident_date"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_line.groupBy("batch_id").agg(
        F.min("source_file").alias("source_file"),
        F.sum("copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("late").cast("long").alias("late_lines"),
        F.min("accident_date").alias("oldest_accident"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


# Reference SQL (DuckDB dialect); used by the tests.
LATE_ARRIVALS_SQL = r"""
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s AS DATE) END AS d
  FROM (SELECT *, regexp_replace(data_inversa,
          '^[\x09-\x0D\x1C-\x20\x85\xA0]+|[\x09-\x0D\x1C-\x20\x85\xA0]+\z', '', 'g') AS s
        FROM crash_records))
SELECT batch_id, min(source_file) AS source_file, count(*) AS lines,
       count(DISTINCT line_no) AS distinct_lines,
       count(DISTINCT line_no) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - d > 30) AS late_lines,
       min(d) AS oldest_accident, min(received_at) AS first_received, max(received_at) AS last_received
FROM l GROUP BY batch_id
"""
