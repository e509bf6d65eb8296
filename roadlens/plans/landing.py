"""The landed raw table with revisions applied, kept as versioned Parquet.

Merging writes a new version folder and marks it complete only after the
write committed, recording the fingerprint of the landed files and the
revisions it was merged from. A rerun with the same inputs reuses the
finished version (idempotent after a stop: an unmarked version is ignored
and merged again); new revisions produce a new version.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.revisions import apply_revisions
from roadlens.plans.build import fingerprint_of
from roadlens.session import list_dirs, path_exists

MARKER = "_MERGE_COMPLETE"


def _finished(spark: SparkSession, root: str, fingerprint: str | None) -> str | None:
    if fingerprint is None:
        return None
    found = []
    for v in list_dirs(spark, root):
        marker = f"{root}/{v}/{MARKER}"
        if v.startswith("v-") and path_exists(spark, f"{marker}/_SUCCESS"):
            rows = spark.read.json(marker).collect()
            if rows and rows[0]["fingerprint"] == fingerprint:
                found.append(v)
    return max(found) if found else None


def upsert_revisions(spark: SparkSession, landed: DataFrame, revisions: DataFrame,
                     root: str) -> DataFrame:
    """Landed rows with each accident's latest revision applied, written below ``root``."""
    root = root.rstrip("/")
    fp = fingerprint_of(spark, landed, revisions)
    version = _finished(spark, root, fp)
    if version is None:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
        apply_revisions(landed, revisions).write.parquet(f"{root}/{version}/rows")
        spark.createDataFrame([(fp, version)], "fingerprint string, version string") \
            .coalesce(1).write.json(f"{root}/{version}/{MARKER}")
    return spark.read.parquet(f"{root}/{version}/rows")
