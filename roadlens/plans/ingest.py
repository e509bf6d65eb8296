"""Landing of raw export files into an append-only raw table with quarantine.

Each ingestion run parses the files not landed before, once, and writes the
result as one batch folder (``kind=record`` rows and ``kind=quarantine``
rows with the reason). A batch becomes visible when Spark's write has
committed it, so a run stopped half way is invisible and its files are
simply taken again by the next run. Files (or archive members) with a
malformed record or a missing column contribute no rows; their path and
reason are kept in the quarantine.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schema import REQUIRED_COLUMNS
from roadlens.session import list_dirs, path_exists
from roadlens.sources.exports import QUARANTINE, RECORD, RECORD_SCHEMA, parse_exports

LANDED_COLUMNS = ["path", "member", "record_no"] + REQUIRED_COLUMNS


def _batches(spark: SparkSession, root: str) -> list[str]:
    base = f"{root}/batches"
    return [f"{base}/{b}" for b in list_dirs(spark, base)
            if path_exists(spark, f"{base}/{b}/_SUCCESS")]


def _read_kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    paths = [f"{b}/kind={kind}" for b in _batches(spark, root)]
    paths = [p for p in paths if path_exists(spark, p)]
    schema = RECORD_SCHEMA.replace("kind string, ", "")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Files (and archive members) set aside, with the reason."""
    return _read_kind(spark, root, QUARANTINE).select("path", "member", "reason")


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of all landed files that were readable whole."""
    member_key = F.coalesce(F.col("member"), F.lit(""))
    bad = quarantined(spark, root).select("path", member_key.alias("_m")).distinct()
    rec = _read_kind(spark, root, RECORD).withColumn("_m", member_key)
    return rec.join(bad, ["path", "_m"], "left_anti").select(*LANDED_COLUMNS)


def ingest_exports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Land the export files not landed before; return every landed record."""
    done = _read_kind(spark, root, RECORD).select("path").unionByName(
        _read_kind(spark, root, QUARANTINE).select("path")).distinct()
    new = files.join(done, "path", "left_anti")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    batch = f"{root}/batches/b-{stamp}-{uuid.uuid4().hex[:8]}"
    parse_exports(new, fail=False).write.partitionBy("kind").parquet(batch)
    return landed_records(spark, root)
