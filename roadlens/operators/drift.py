"""Landing batches whose columns go missing, hold new values or shift in distribution."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.keys import few_keys
from roadlens.functions.text import clean_text
from roadlens.schema import REQUIRED_COLUMNS, STAGING_TYPES

#: The columns that stay text when lines are cleaned, without the time of day.
CHECKED_COLUMNS = [c for c in REQUIRED_COLUMNS if c not in STAGING_TYPES and c != "horario"]


LINE_KEY = ["source_file", "line_no"]


def each_line_once(landed: DataFrame) -> DataFrame:
    """Landed lines without the copies of a line. Only lines that have copies are shuffled whole."""
    copied = few_keys(landed.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*LINE_KEY).persist())
    same = reduce(and_, (F.col(f"l.{c}").eqNullSafe(F.col(f"c.{c}")) for c in LINE_KEY))
    part = lambda how: landed.alias("l").join(copied.alias("c"), same, how)
    return part("left_anti").unionByName(part("left_semi").dropDuplicates(LINE_KEY))


def batch_drift(landed: DataFrame, columns: list[str] = CHECKED_COLUMNS) -> DataFrame:
    """One row per landing batch and column, against all batches that landed before.

    ``missing`` counts lines without a value, ``new_values`` and ``new_lines`` values that no earlier batch has.
    ``shift`` is half the summed difference between the shares that each value has in the batch and had before:
    0 for the same distribution, 1 for nothing in common, null for the first batch. Copies of a line count once.
    Lines are added up by batch and value first; all that follows has one row for each of these.
    """
    lines = each_line_once(landed.select(*LINE_KEY, "batch_id", "received_at", *columns))
    batches = lines.groupBy("batch_id").agg(F.min("received_at").alias("first"), F.count(F.lit(1)).alias("lines"))
    order = Window.orderBy("first", "batch_id")  # one row for each batch
    batches = batches.select("batch_id", "lines", F.row_number().over(order).alias("turn"),
                             (F.sum("lines").over(order) - F.col("lines")).alias("lines_before"))
    # Different texts may be the same once cleaned.
    landed_values = lines.select("batch_id", F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))).alias("v")).groupBy(
        "batch_id", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    values = landed_values.groupBy("batch_id", "column_name", clean_text("value").alias("value")).agg(
        F.sum("n").alias("n")).join(batches, "batch_id")
    earlier = Window.partitionBy("column_name", "value").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    new = F.col("value").isNotNull() & (F.col("before") == 0)
    share_before = F.try_divide("before", "lines_before")
    apart = F.abs(F.col("n") / F.col("lines") - share_before)
    # Earlier values that the batch lacks make up what its own values leave of the earlier lines.
    shift = (F.sum(apart) + 1 - F.sum(share_before)) / 2
    return values.groupBy("batch_id", "column_name", "lines").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count_if(new).alias("new_values"), F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).alias("new_lines"),
        F.when(shift < 0, 0.0).when(shift > 1, 1.0).otherwise(shift).alias("shift"))  # but for rounding
