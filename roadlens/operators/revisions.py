"""Republished accidents: the latest revision of an accident replaces all its rows.

The winner of each accident is ``max(struct(published_at, revision_id))``, an
aggregation that does not depend on the order in which revisions arrive, so
merging is idempotent and order-free. Landed rows of revised accidents are
removed with an anti-join on the accident key, and the winning revision's
rows are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import strip_ws
from roadlens.schema import EXPORT_COLUMNS

REVISED_COLUMNS = EXPORT_COLUMNS + ["revision_id"]


def accident_key() -> F.Column:
    """An accident is its id text with surrounding white space removed."""
    return strip_ws("id")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per revised accident: its key and the winning revision id."""
    win = revisions.groupBy(accident_key().alias("_acc")).agg(
        F.max(F.struct("published_at", "revision_id")).alias("_w"))
    return win.select("_acc", F.col("_w.revision_id").alias("revision_id"))


def winning_rows(revisions: DataFrame) -> DataFrame:
    """All rows of each accident's latest revision (exact repeats kept)."""
    win = latest_revisions(revisions)
    rows = revisions.withColumn("_acc", accident_key())
    return rows.join(win, ["_acc", "revision_id"], "left_semi").select(*REVISED_COLUMNS)


def apply_revisions(landed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Landed rows of unrevised accidents plus every row of each latest revision."""
    win = latest_revisions(revisions).select("_acc")
    base = (
        landed.withColumn("_acc", accident_key()).join(win, "_acc", "left_anti")
        .select(*EXPORT_COLUMNS, F.lit(None).cast("long").alias("revision_id"))
    )
    return base.unionByName(winning_rows(revisions))


# Reference SQL (DuckDB dialect) of the merge; used by the tests.
_STRIP = r"regexp_replace(id, '^[\x09-\x0D\x1C-\x20\x85\xA0]+|[\x09-\x0D\x1C-\x20\x85\xA0]+\z', '', 'g')"
REVISED_CTE_SQL = f"""
win AS (
  SELECT acc, arg_max(revision_id, (published_at, revision_id)) AS revision_id
  FROM (SELECT *, {_STRIP} AS acc FROM record_revisions) GROUP BY acc),
revised AS (
  SELECT {', '.join(EXPORT_COLUMNS)}, CAST(NULL AS BIGINT) AS revision_id
  FROM crash_records WHERE {_STRIP} NOT IN (SELECT acc FROM win)
  UNION ALL
  SELECT {', '.join('r.' + c for c in EXPORT_COLUMNS)}, r.revision_id
  FROM (SELECT *, {_STRIP} AS acc FROM record_revisions) r
  JOIN win w ON w.acc = r.acc AND w.revision_id = r.revision_id)
"""
APPLY_REVISIONS_SQL = f"WITH {REVISED_CTE_SQL} SELECT * FROM revised"
