"""The figures of each month as they were known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import clean_text, strict_date, strict_long
from roadlens.operators.revisions import accident_key

DEATH = "Óbito"


def next_report(time: Column) -> Column:
    """The first day of the month after ``time``: the first report that knows of it."""
    date = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))  # in UTC
    return F.add_months(F.trunc(date, "month"), 1)


def figures_as_known(landed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Accidents and deaths of each month, by the first day of every month on which they were reported.

    A landed line is known from the report after it was received until its accident is revised; a revision until
    the next one. Lines become one row per accident and period of validity before they are dealt out to the
    reports. Accidents without any date are left out.
    """
    facts = lambda rows: [strict_long(clean_text("id"), "id").alias("id"), strict_date(clean_text("data_inversa"), "data_inversa").alias("day"),
                          F.when(clean_text("estado_fisico") == DEATH, strict_long(clean_text("pesid"), "pesid")).alias("dead")]
    order = Window.partitionBy("_acc").orderBy("published_at", "revision_id")
    periods = revisions.select(accident_key().alias("_acc"), "published_at", "revision_id").distinct().select(
        "_acc", "revision_id", "published_at", next_report(F.col("published_at")).alias("since"),
        next_report(F.lead("published_at").over(order)).alias("until"))
    revised = periods.groupBy("_acc").agg(F.min("since").alias("until"))
    first = landed.withColumn("_acc", accident_key()).join(revised, "_acc", "left").select(
        *facts(landed), next_report(F.col("received_at")).alias("since"), "until")
    later = revisions.withColumn("_acc", accident_key()).join(
        periods, ["_acc", "revision_id", "published_at"]).select(*facts(revisions), "since", "until")
    last = F.greatest(*(F.lit(t.agg(F.max(next_report(F.col(c)))).first()[0]).cast("date")
                        for t, c in ((landed, "received_at"), (revisions, "published_at"))))
    spans = first.unionByName(later).where("id IS NOT NULL").groupBy("id", "since", "until").agg(
        F.min("day").alias("day"), F.collect_set("dead").alias("dead"))
    known = spans.withColumn("end", F.coalesce(F.add_months("until", -1), last)).where("since <= end").select(
        "id", "day", "dead", F.explode(F.expr("sequence(since, end, interval 1 month)")).alias("known_on"))
    accidents = known.groupBy("known_on", "id").agg(
        F.trunc(F.min("day"), "month").alias("month"), F.size(F.array_distinct(F.flatten(F.collect_list("dead")))).alias("deaths"))
    return accidents.where("month IS NOT NULL").groupBy("known_on", "month").agg(
        F.count(F.lit(1)).alias("Acidentes"), F.sum("deaths").alias("Mortes"))
