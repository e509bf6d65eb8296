"""Keeping the written model current as republished accidents arrive.

A refresh takes the lines of revised accidents back and adds those of their latest
revisions. Every row of the written tables has its number of lines, so the tables follow
from these changes alone: rows that no line stands behind any more go, in the dimensions too.
The landed lines are read once, to find those of revised accidents, and aren't shuffled. The
completion marker moves only after validation; a failed refresh leaves the previous build in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.clean import clean_staging
from roadlens.operators.model import LINES
from roadlens.operators.revisions import accident_key, apply_revisions, latest_revisions, winning_rows
from roadlens.plans.build import clean_parts, default_model_root, fingerprint_of, load_or_build
from roadlens.plans.store import ModelStore, ModelValidationError


def revision_changes(landed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Staging rows that revisions change: -1 line for each replaced one, 1 for each new one."""
    revised = latest_revisions(revisions).select("_acc")
    replaced = landed.withColumn("_acc", accident_key()).join(revised, "_acc", "left_semi")
    return clean_staging(replaced).withColumn(LINES, F.lit(-1)).unionByName(
        clean_staging(winning_rows(revisions)).withColumn(LINES, F.lit(1)))


def refresh_model_with_revisions(spark: SparkSession, landed: DataFrame, revisions: DataFrame,
                                 root: str | None = None) -> DataFrame:
    """Bring the written model up to date with revised accidents; returns table row counts."""
    root = root or default_model_root(spark, landed)
    store = ModelStore(spark, root)
    target = fingerprint_of(spark, landed, revisions)
    done = store.latest(target)
    if done is not None:
        model = store.load(done)
    else:
        try:
            previous = load_or_build(spark, landed, root, fingerprint_of(spark, landed))
        except ModelValidationError:  # the revisions may mend it
            model = store.build(clean_parts(apply_revisions(landed, revisions)), target)
        else:
            model = store.update(previous, revision_changes(landed, revisions), target)
    model.register_views(spark)
    return model.counts_frame(spark)
