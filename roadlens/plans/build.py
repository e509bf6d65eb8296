"""The load job: landed export rows to a validated, written model."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.clean import clean_distinct
from roadlens.operators.model import LINES, PARTS
from roadlens.plans.store import Model, ModelStore
from roadlens.session import input_fingerprint, source_key, work_path


def fingerprint_of(spark: SparkSession, *frames: DataFrame) -> str | None:
    """Identity of the files behind DataFrames; None when one is not file-backed."""
    parts = []
    for df in frames:
        files = df.inputFiles()
        if not files:
            return None
        parts.append(input_fingerprint(spark, sorted(files)))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


def default_model_root(spark: SparkSession, raw: DataFrame) -> str:
    """A model folder below the shared folder, one for each set of folders that the input lies in.

    It stays the same when files are added. Several sources in one folder need roots of their own.
    """
    folders = sorted({f.rsplit("/", 1)[0] for f in raw.inputFiles()})
    return work_path(spark, "models", source_key(*folders) if folders else "adhoc")


def clean_parts(raw: DataFrame) -> dict[str, DataFrame]:
    """Landed lines, cleaned for a build: the distinct rows of each part of the model."""
    return {part: clean_distinct(raw, columns, LINES) for part, columns in PARTS.items()}


_AUTO = "auto"
#: Session setting: deal the landed lines out to so many partitions before they are cleaned.
PARTITIONS_SETTING = "roadlens.load.partitions"


def load_or_build(spark: SparkSession, raw: DataFrame, root: str | None = None,
                  fingerprint: str | None = _AUTO) -> Model:
    """Reuse the finished build of this input, or clean, normalize, validate and write one.

    Raises ``ModelValidationError`` (and writes no marker) when a table breaks
    a primary-key or NOT NULL rule.
    """
    root = root or default_model_root(spark, raw)
    store = ModelStore(spark, root)
    fp = fingerprint_of(spark, raw) if fingerprint == _AUTO else fingerprint
    version = store.latest(fp)
    if version is not None:
        return store.load(version)
    partitions = spark.conf.get(PARTITIONS_SETTING, None)
    return store.build(clean_parts(raw.repartition(int(partitions)) if partitions else raw), fp)


def build_model(spark: SparkSession, raw: DataFrame, root: str | None = None) -> DataFrame:
    """Build (or reuse) the model and register its tables as SQL views.

    Returns one row per model table: ``table_name`` and ``row_count``.
    """
    model = load_or_build(spark, raw, root)
    model.register_views(spark)
    return model.counts_frame(spark)


def build_model_from_archives(spark: SparkSession, files: DataFrame,
                              root: str | None = None) -> DataFrame:
    """Build (or reuse) the model straight from raw export files.

    The files are parsed once, strictly (any ragged record or missing column
    fails the whole build: no tables, no marker), into a landing folder of
    this run, from which the model is built as from landed rows.
    """
    from roadlens.schema import REQUIRED_COLUMNS
    from roadlens.session import new_path, remove_own_path
    from roadlens.sources.exports import export_records

    root = root or default_model_root(spark, files)
    store = ModelStore(spark, root)
    fp = fingerprint_of(spark, files)
    version = store.latest(fp)
    if version is not None:
        model = store.load(version)
    else:
        import uuid

        landing = new_path(spark, f"{root}/_landing-{uuid.uuid4().hex}")
        try:
            export_records(files).select(*REQUIRED_COLUMNS).write.parquet(landing)
            model = store.build(clean_parts(spark.read.parquet(landing)), fp)
        finally:
            remove_own_path(spark, landing)
    model.register_views(spark)
    return model.counts_frame(spark)
