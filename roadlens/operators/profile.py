"""Table inspection: names, shapes, columns and column profiles of the model.

An exact profile groups each column on its own, as several distinct counts in
one aggregation would copy every row once per column. An approximate one is a
single pass per table; its one-row result is turned into rows with ``inline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans.store import Model
from roadlens.schema import TABLE_NAMES, TABLES

# Size of the HyperLogLog sketches of approximate distinct counts: 2^14
# buckets, a relative standard error of about 0.8%, so the 5% bound callers
# rely on is over six standard errors. The sketch is a binary aggregation
# buffer merged across partitions, so no distinct values are shuffled.
HLL_LG_K = 14
# Accuracy of approximate percentiles: rank error at most rows / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(c: F.Column) -> F.Column:
    """Estimated number of distinct non-null values of any column."""
    return F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), HLL_LG_K)), F.lit(0)
    )


def list_tables(spark: SparkSession, m: Model) -> DataFrame:
    """The model tables registered for SQL, as the catalog lists them."""
    m.register_views(spark)
    listed = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    names = [n for n in TABLE_NAMES if n.lower() in listed]
    return spark.createDataFrame([(n,) for n in names], "table_name string")


def table_shape(spark: SparkSession, m: Model) -> DataFrame:
    """Rows and columns of each model table."""
    parts = [
        m[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                 F.lit(len(m[n].columns)).alias("n_columns"))
        for n in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


def table_columns(spark: SparkSession, m: Model) -> DataFrame:
    """Column names of each model table, in order (0-based ``cid``)."""
    rows = [(n, i, c) for n in TABLE_NAMES for i, c in enumerate(m[n].columns)]
    return spark.createDataFrame(rows, "table_name string, cid int, name string")


def _exact_profile(name: str, df: DataFrame) -> DataFrame:
    """One grouping for each column: it reads that column alone and combines equal values early."""
    spec = TABLES[name]
    parts = []
    for i, (c, kind) in enumerate(spec.columns):
        values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
        parts.append(values.agg(
            total(F.col("n")).alias("row_count"),
            total(F.when(F.col("value").isNotNull(), F.col("n"))).alias("notnull_count"),
            F.count("value").alias("unique_count"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(i).alias("cid"), F.lit(c).alias("name"),
            F.lit(kind).alias("type"), F.lit(c in spec.not_null).alias("notnull"),
            F.lit(spec.key.index(c) + 1 if c in spec.key else 0).alias("pk"),
            "row_count", "notnull_count", "unique_count"))
    return reduce(DataFrame.unionByName, parts)


def _profile_one(name: str, df: DataFrame, approx: bool) -> DataFrame:
    if not approx:
        return _exact_profile(name, df)
    spec = TABLES[name]
    types = dict(spec.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count(c).alias(f"nn__{c}"))
        aggs.append(approx_distinct(F.col(c)).alias(f"ud__{c}"))
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(df.columns):
        pk = spec.key.index(c) + 1 if c in spec.key else 0
        unique = F.least(F.col(f"ud__{c}"), F.col(f"nn__{c}"))
        structs.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(i).alias("cid"), F.lit(c).alias("name"),
            F.lit(types[c]).alias("type"), F.lit(c in spec.not_null).alias("notnull"),
            F.lit(pk).alias("pk"), F.col("__rows").alias("row_count"),
            F.col(f"nn__{c}").alias("notnull_count"), unique.cast("long").alias("unique_count"),
        ))
    return one.select(F.inline(F.array(*structs)))


def table_profile(m: Model, approx: bool = False) -> DataFrame:
    """Per column: declared type, NOT NULL, key position, total, non-null and distinct counts.

    ``approx=True`` estimates the distinct counts with HyperLogLog++ (about
    1% standard error), which needs no shuffle of distinct values.
    """
    return reduce(DataFrame.unionByName, [_profile_one(n, m[n], approx) for n in TABLE_NAMES])


def approx_state_points(m: Model) -> DataFrame:
    """Per state: exact accidents and the estimated number of distinct positions."""
    segs = m.small("Trecho").select(F.col("ID").alias("TID"), "MID")
    towns = m.small("Municipio").select(F.col("ID").alias("MID"), "UF")
    acc = m["Acidente"].select("TID", "Latitude", "Longitude").join(segs, "TID").join(towns, "MID")
    point = F.when(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull(),
                   F.struct("Latitude", "Longitude"))
    per_state = acc.groupBy("UF").agg(
        F.count(F.lit(1)).alias("accidents"),
        approx_distinct(F.to_json(point)).alias("points"))
    return per_state.select("UF", "accidents",
                            F.least("points", "accidents").cast("long").alias("points"))


def approx_age_quartiles(m: Model) -> DataFrame:
    """Approximate age quartiles of the people in each recorded physical state."""
    people = m["Envolveu_vitima"].where("Estado_fisico IS NOT NULL")
    q = F.percentile_approx("Idade", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    agg = people.groupBy("Estado_fisico").agg(F.count("Idade").alias("people"), q.alias("_q"))
    return agg.select("Estado_fisico", "people", *[
        F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
