"""Model validation: primary keys, NOT NULL columns and foreign keys.

Each table's key check is one aggregation keyed on its primary key (a shuffle
whose size is the table's distinct keys after map-side partial aggregation);
the checks of all tables are unioned into one small result so that a single
Spark job runs them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import FOREIGN_KEYS, TABLES


def _key_stats(name: str, df: DataFrame) -> DataFrame:
    spec = TABLES[name]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key])
    per_key = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.count_if(~any_null & (F.col("n") > 1)).alias("pk_duplicate"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("long").alias("pk_null"),
    )
    return stats.select(
        F.lit(name).alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("pk_duplicate").alias("rule"), F.col("pk_duplicate").cast("long").alias("v")),
            F.struct(F.lit("pk_null").alias("rule"), F.col("pk_null").alias("v")),
        )).alias("x"),
    ).select("table_name", "x.rule", F.lit(None).cast("string").alias("column_name"),
             F.col("x.v").alias("violations"))


def _not_null_stats(name: str, df: DataFrame) -> DataFrame | None:
    spec = TABLES[name]
    if not spec.not_null:
        return None
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null])
    return counts.select(
        F.lit(name).alias("table_name"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("v"))
            for c in spec.not_null
        ])).alias("x"),
    ).select("table_name", F.lit("not_null").alias("rule"), "x.column_name",
             F.col("x.v").alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule: ``pk_duplicate``, ``pk_null`` and ``not_null``.

    ``pk_duplicate`` counts key values held by more than one row, ``pk_null``
    rows with a null key part, ``not_null`` the nulls of a declared NOT NULL
    column. All rules are listed, zeros included.
    """
    parts = [_key_stats(n, tables[n]) for n in TABLES]
    parts += [p for p in (_not_null_stats(n, tables[n]) for n in TABLES) if p is not None]
    return reduce(DataFrame.unionByName, parts)


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key matches no parent ID, per foreign key.

    The child is first reduced to one row per key value with its row count,
    so the join shuffles distinct keys, not child rows.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        per_key = tables[child].groupBy(F.col(column).alias("k")).agg(
            F.count(F.lit(1)).alias("n"))
        parent_ids = tables[parent].select(F.col("ID").alias("k")).distinct().withColumn(
            "_found", F.lit(True))
        counted = per_key.join(parent_ids, "k", "left").agg(
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("_found").isNull(), F.col("n"))),
                       F.lit(0)).cast("long").alias("orphans"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))),
                       F.lit(0)).cast("long").alias("null_keys"),
        )
        parts.append(counted.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), "orphans", "null_keys"))
    return reduce(DataFrame.unionByName, parts)
