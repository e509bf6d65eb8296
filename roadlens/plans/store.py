"""Versioned Parquet storage of the model with a completion marker.

A model root holds one folder per build (``v-<time>-<id>``). A build writes
its twelve tables into a fresh folder, validates what it wrote and only then
writes the folder's completion marker, a small JSON data set with each table's
row count and the fingerprint of the input it was built from. Readers take the
newest folder that has a marker, so a build that stopped half way is never
read (and is redone), and a failed refresh leaves the previous build in place.

Each written row has the number of export lines behind it, in a column that
readers of the model don't see. With it, a new version is made from the previous
one and the lines that were added or taken back.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.model import BUILDERS, LINES, build_tables, changed_rows, first_offices, station_offices
from roadlens.operators.quality import check_constraints
from roadlens.schema import TABLE_NAMES, TABLES
from roadlens.session import compiled_methods, list_dirs, new_path, path_exists, remove_own_path

MARKER = "_MODEL_COMPLETE"
# Validation results of a finished build, kept next to its tables.
CHECKS = "_CHECKS"
#: The regional offices and operating units that stations' lines name, of which the model has one each.
OFFICES = "_OFFICES"
STATIONS = "Delegacia"
CHECKS_SCHEMA = "table_name string, rule string, column_name string, violations bigint"

# Largest row count for which a model table may be broadcast to every task.
BROADCAST_MAX_ROWS = 500_000

# Within-file ordering of written tables, so that Parquet row-group statistics
# let the common report filters (date, severity, physical state, highway,
# state) skip row groups.
CLUSTER_BY = {
    "Acidente": ["Classificacao", "Data"],
    "Trecho": ["Br"],
    "Municipio": ["UF"],
    "Envolveu_vitima": ["Estado_fisico"],
    "Condicao_climatica": ["Descricao"],
}

# Finished versions already opened in this application: (application, path) -> Model.
_LOADED: dict[tuple[str, str], "Model"] = {}

# Parallel table writes: independent Spark jobs share the cluster's slots.
WRITE_THREADS = 4


def _tag(fingerprint: str | None) -> str:
    """Short form of an input fingerprint, part of a version's folder name."""
    return (fingerprint or "adhoc")[:20]


class ModelValidationError(RuntimeError):
    """The built tables break a primary-key or NOT NULL rule."""

    def __init__(self, violations: list[tuple]):
        self.violations = violations
        lines = ", ".join(f"{t}{'.' + c if c else ''} {r}={v}" for t, r, c, v in violations)
        super().__init__(f"model validation failed: {lines}")


class Model:
    """The twelve model tables, with their row counts when known."""

    def __init__(self, tables: dict[str, DataFrame], counts: dict[str, int] | None = None,
                 path: str | None = None):
        self.tables = tables
        self.counts = counts
        self.path = path

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def bounded(self, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
        """True when the table is known to be small enough to broadcast."""
        if self.counts is not None and name in self.counts:
            return self.counts[name] <= max_rows
        return False

    def small(self, name: str) -> DataFrame:
        """The table, marked for broadcast when its size is known to be bounded."""
        df = self.tables[name]
        return F.broadcast(df) if self.bounded(name) else df

    def register_views(self, spark: SparkSession) -> None:
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        if self.counts is None:
            raise ValueError("row counts are only known for a written model")
        rows = [(n, int(self.counts[n])) for n in TABLE_NAMES]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _touched(name: str, table: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of a table whose key is that of a changed row."""
    keys = changed.select(*(F.col(k).alias(f"_changed_{k}") for k in TABLES[name].key)).distinct()
    return table.join(keys, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in TABLES[name].key)), "left_semi")


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, version: str) -> str:
        return f"{self.root}/{version}/{MARKER}"

    def complete_versions(self) -> list[str]:
        """Finished versions (marker committed), found from folder listings only."""
        return [v for v in list_dirs(self.spark, self.root)
                if v.startswith("v-") and path_exists(self.spark, self._marker(v) + "/_SUCCESS")]

    def latest(self, fingerprint: str | None = "*") -> str | None:
        """Newest complete version, optionally only one built from ``fingerprint``.

        A version's folder name ends with the fingerprint of its input, so
        no marker has to be read to find it.
        """
        if fingerprint is None:
            return None
        found = [v for v in self.complete_versions()
                 if fingerprint == "*" or v.endswith("-" + _tag(fingerprint))]
        return max(found) if found else None

    def load(self, version: str) -> Model:
        """The tables of a finished version (immutable, so cached per application)."""
        path = f"{self.root}/{version}"
        key = (self.spark.sparkContext.applicationId, path)
        if key in _LOADED:
            return _LOADED[key]
        _LOADED[key] = self._load(version)
        return _LOADED[key]

    def _load(self, version: str) -> Model:
        path = f"{self.root}/{version}"
        rows = self.spark.read.json(self._marker(version)).collect()
        counts = {r["table_name"]: int(r["row_count"]) for r in rows}
        tables = {
            n: self.spark.read.schema(TABLES[n].ddl).parquet(f"{path}/{n}") for n in TABLE_NAMES
        }
        return Model(tables, counts, path)

    def checks(self, version: str) -> DataFrame | None:
        """The constraint checks a finished build passed (all zero), if stored."""
        if not path_exists(self.spark, f"{self.root}/{version}/{CHECKS}/_SUCCESS"):
            return None
        return self.spark.read.schema(CHECKS_SCHEMA).parquet(f"{self.root}/{version}/{CHECKS}")

    def build(self, staging: DataFrame | dict[str, DataFrame], fingerprint: str | None) -> Model:
        """Materialize staging once in a fresh folder, then write the model from it.

        ``staging`` has a row for each line, or for each of ``PARTS`` the distinct rows with their number of
        lines. Cleaning then runs once, spread over the cluster, and every table job restarts from what was
        written rather than the raw lines.
        """
        path = new_path(self.spark, f"{self.root}/_staging-{uuid.uuid4().hex}")
        try:
            with compiled_methods(self.spark):
                if isinstance(staging, dict):
                    with ThreadPoolExecutor(WRITE_THREADS) as pool:
                        list(pool.map(lambda part: staging[part].write.parquet(f"{path}/{part}"), staging))
                    rows = {part: self.spark.read.parquet(f"{path}/{part}") for part in staging}
                    offices = station_offices(rows["accidents"])
                else:
                    staging.write.parquet(path)
                    rows = self.spark.read.parquet(path).withColumn(LINES, F.lit(1))
                    offices = station_offices(rows)
                return self.write(build_tables(rows) | {OFFICES: offices}, fingerprint)
        finally:
            remove_own_path(self.spark, path)

    def _counted(self, version: Model) -> dict[str, DataFrame]:
        """The written tables with the number of lines behind each row."""
        ddl = {n: f"{TABLES[n].ddl}, {LINES} bigint" for n in TABLE_NAMES if n != STATIONS}
        ddl[OFFICES] = f"{TABLES[STATIONS].ddl}, {LINES} bigint"
        return {n: self.spark.read.schema(d).parquet(f"{version.path}/{n}") for n, d in ddl.items()}

    def update(self, previous: Model, changes: DataFrame, fingerprint: str | None) -> Model:
        """A new version: a finished one with changed lines.

        ``changes`` are staging rows with a number of lines, 1 for an added line and -1 for one that is taken
        back. Only they and the written tables are read, and only keys that they touch are validated: the
        previous version has no violation.
        """
        path = new_path(self.spark, f"{self.root}/_changes-{uuid.uuid4().hex}")
        try:
            with compiled_methods(self.spark):
                changes.write.parquet(f"{path}/lines")
            lines = self.spark.read.parquet(f"{path}/lines")
            builders = {n: b for n, b in BUILDERS.items() if n != STATIONS} | {OFFICES: station_offices}

            def reduced(name: str) -> DataFrame:
                # Written, so that its size is known when it meets the table.
                rows = builders[name](lines).where(F.col(LINES) != 0)
                rows.write.parquet(f"{path}/{name}")
                return self.spark.read.schema(rows.schema).parquet(f"{path}/{name}")

            with ThreadPoolExecutor(WRITE_THREADS) as pool:
                changed = dict(zip(builders, pool.map(reduced, builders)))
            tables = {n: changed_rows(rows, changed[n]) for n, rows in self._counted(previous).items()}
            tables[STATIONS] = first_offices(tables[OFFICES])
            return self.write(tables, fingerprint, changed | {STATIONS: changed[OFFICES]})
        finally:
            remove_own_path(self.spark, path)

    def copy(self, model: Model) -> Model:
        """A new version with the tables of a finished one."""
        return self.write(self._counted(model) | {STATIONS: model[STATIONS]}, None)

    def write(self, tables: dict[str, DataFrame], fingerprint: str | None,
              changed: dict[str, DataFrame] | None = None) -> Model:
        """Write, validate and mark a new version; raise on any violation.

        With ``changed`` only the keys in these rows are validated.

        A failed validation removes the folder this call wrote and leaves the
        previous versions and their markers untouched.
        """
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"v-{stamp}-{uuid.uuid4().hex[:8]}-{_tag(fingerprint)}"
        path = new_path(self.spark, f"{self.root}/{version}")

        def write_one(name: str) -> None:
            df = tables[name]
            if name in CLUSTER_BY:
                df = df.sortWithinPartitions(*CLUSTER_BY[name])
            df.write.mode("error").parquet(f"{path}/{name}")

        try:
            with ThreadPoolExecutor(WRITE_THREADS) as pool:
                list(pool.map(write_one, tables))
            written = {
                n: self.spark.read.schema(TABLES[n].ddl).parquet(f"{path}/{n}") for n in TABLE_NAMES
            }
            counts_rows = [
                written[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                for n in TABLE_NAMES
            ]
            counts = {r["table_name"]: int(r["row_count"])
                      for r in reduce(DataFrame.unionByName, counts_rows).collect()}
            checks = [tuple(r) for r in check_constraints(
                written if changed is None else {n: _touched(n, df, changed[n]) for n, df in written.items()}).collect()]
            bad = [r for r in checks if r[3] > 0]
            if bad:
                raise ModelValidationError(bad)
            self.spark.createDataFrame(checks, CHECKS_SCHEMA).coalesce(1).write.mode(
                "error").parquet(f"{path}/{CHECKS}")
        except BaseException:
            remove_own_path(self.spark, path)
            raise
        marker_rows = [(n, counts[n], fingerprint, version) for n in TABLE_NAMES]
        self.spark.createDataFrame(
            marker_rows, "table_name string, row_count bigint, fingerprint string, version string"
        ).coalesce(1).write.mode("error").json(self._marker(version))
        return Model(written, counts, path)


