"""Versions of the landed rows with their model, of which only the newest are kept."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.revisions import apply_revisions
from roadlens.plans.refresh import revision_changes
from roadlens.plans.store import Model, ModelStore
from roadlens.schema import TABLE_NAMES
from roadlens.session import list_dirs, made_here, new_path, path_exists, remove_own_path

FINISHED = "_FINISHED"
LANDED = "landed"
#: Finished versions that are kept.
KEEP = 2


class Versions:
    """Numbered versions below ``root``: each attempt to store one has a folder, the finished one a marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def found(self) -> dict[int, list[str]]:
        """The folders of each version, those that stopped runs left among them."""
        out: dict[int, list[str]] = {}
        for name in list_dirs(self.spark, self.root):
            for attempt in list_dirs(self.spark, f"{self.root}/{name}"):
                out.setdefault(int(name.split("=")[1]), []).append(f"{self.root}/{name}/{attempt}")
        return out

    def finished(self) -> dict[int, str]:
        return {n: p for n, paths in self.found().items() for p in paths
                if path_exists(self.spark, f"{p}/{FINISHED}/_SUCCESS")}

    def add(self, number: int, landed: DataFrame, base: Model, changes: DataFrame | None) -> str:
        """Store landed rows and their model: ``base`` as it is, or brought up to date with revisions."""
        path = new_path(self.spark, f"{self.root}/version={number:06d}/{uuid.uuid4().hex}")
        landed.write.parquet(f"{path}/{LANDED}")
        store = ModelStore(self.spark, f"{path}/model")
        if changes is None:
            store.copy(base)
        else:
            store.update(base, changes, None)
        self.spark.createDataFrame([(number,)], "version int").coalesce(1).write.json(f"{path}/{FINISHED}")
        return path

    def retire(self, keep: int = KEEP) -> list[str]:
        """Delete every version older than the newest ``keep`` finished ones, and what stopped runs left of these.

        A version that isn't finished yet protects nothing and replaces nothing. Only folders that this run made
        are deleted; those of earlier runs stay until an operator removes them. Returns the deleted folders.
        """
        finished = self.finished()
        if len(finished) < keep:
            return []
        oldest_kept, newest = sorted(finished)[-keep], max(finished)
        gone = [p for n, paths in self.found().items() for p in paths
                if (n < oldest_kept or n <= newest and p != finished.get(n)) and made_here(p)]
        for path in gone:
            remove_own_path(self.spark, path)
        return gone

    def counts(self) -> DataFrame:
        """(version, table_name, row_count) of every finished version, read from its files."""
        rows = []
        for number, path in sorted(self.finished().items()):
            store = ModelStore(self.spark, f"{path}/model")
            tables = store.load(store.latest()).tables | {LANDED: self.spark.read.parquet(f"{path}/{LANDED}")}
            rows += [tables[n].agg(F.lit(number).alias("version"), F.lit(n).alias("table_name"),
                                   F.count(F.lit(1)).alias("row_count")) for n in [LANDED, *TABLE_NAMES]]
        return reduce(DataFrame.unionByName, rows)


def store_versions(spark: SparkSession, landed: DataFrame, revisions: DataFrame, until: list, base: Model,
                   root: str, keep: int = KEEP) -> DataFrame:
    """Store the landed rows and the model as first landed, then once for each date in ``until``; keep the newest.

    Each later version has the revisions published before its date; a date of None takes all. Versions up to the
    newest finished one aren't made again. Returns the rows of each table of the versions that remain.
    """
    versions = Versions(spark, root)
    done = max(versions.finished(), default=0)
    for number, date in enumerate([..., *until], 1):
        if number <= done:
            continue
        if date is ...:
            versions.add(number, landed, base, None)
            continue
        known = revisions if date is None else revisions.where(F.col("published_at") < F.lit(date))
        versions.add(number, apply_revisions(landed, known), base, revision_changes(landed, known))
    versions.retire(keep)
    return versions.counts()
