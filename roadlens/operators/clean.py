"""Cleaning and typing of landed export rows into staging rows.

All of it is one narrow projection and filter, so it fuses into the scan's
whole-stage-codegen stage and Catalyst prunes it to the columns a consumer
reads: a table built from staging only reads the export columns it needs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import (
    clean_text,
    decimal_comma_number,
    has_value,
    lenient_int,
    lenient_real,
    strict_date,
    strict_long,
    yes_no_flag,
)
from roadlens.schema import REQUIRED_COLUMNS

# Columns whose absence drops a row: a line must name a person, a vehicle and a role.
COMPLETENESS_COLUMNS = ["pesid", "id_veiculo", "tipo_envolvido"]

# Oldest verified human age; rows above it are implausible.
MAX_PLAUSIBLE_AGE = 116


def complete() -> Column:
    """Whether a landed line names a person, a vehicle and a role."""
    return reduce(and_, map(has_value, COMPLETENESS_COLUMNS))


def typed_columns(columns: list[str] = REQUIRED_COLUMNS) -> list[Column]:
    """Cleaned, typed expressions for ``columns`` of landed lines."""
    c = {name: clean_text(name) for name in REQUIRED_COLUMNS}
    typed = {
        "id": strict_long(c["id"], "id"),
        "data_inversa": strict_date(c["data_inversa"], "data_inversa"),
        "latitude": decimal_comma_number(c["latitude"]),
        "longitude": decimal_comma_number(c["longitude"]),
        "km": lenient_real(c["km"]),
        "causa_principal": yes_no_flag(c["causa_principal"]),
        "id_veiculo": strict_long(c["id_veiculo"], "id_veiculo"),
        "ano_fabricacao_veiculo": strict_long(c["ano_fabricacao_veiculo"], "ano_fabricacao_veiculo"),
        "pesid": strict_long(c["pesid"], "pesid"),
        "idade": lenient_int(c["idade"]),
    }
    return [typed.get(name, c[name]).alias(name) for name in columns]


def clean_staging(raw: DataFrame, extra_columns: list[str] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Typed, cleaned staging rows of landed export lines.

    Sentinels become null, text is stripped, age and km are read leniently,
    flags and coordinates are parsed, ids and dates are typed strictly (a bad
    one fails the job), and lines without person, vehicle or role are dropped.
    ``extra_columns`` are passed through untouched (for example landing
    metadata that a streaming job keys on). ``partitions`` deals the lines out
    before they are cleaned, for inputs in fewer pieces than there are cores.
    """
    keep = [F.col(c) for c in (extra_columns or [])]
    raw = raw.repartition(partitions) if partitions else raw
    # The completeness test runs before any typing, so the junk ids of a
    # dropped line never fail the job.
    return raw.where(complete()).select(*keep, *typed_columns())


def clean_distinct(raw: DataFrame, columns: list[str], lines: str) -> DataFrame:
    """The distinct values of ``columns`` in the lines that staging keeps, cleaned, with their number of ``lines``.

    An accident's lines repeat its values for every person, vehicle and cause. They are combined as they landed,
    so that each combination is cleaned once. Different texts may be the same once cleaned.
    """
    landed = raw.where(complete()).groupBy(*columns).agg(F.count(F.lit(1)).alias(lines))
    return landed.select(*typed_columns(columns), lines)


def filter_age(staging: DataFrame, max_age: int | None = MAX_PLAUSIBLE_AGE) -> DataFrame:
    """Keep staging rows with a known age of at most ``max_age``.

    ``max_age=None`` turns the rule off and returns staging unchanged.
    """
    if max_age is None:
        return staging
    return staging.where(F.col("idade").isNotNull() & (F.col("idade") <= F.lit(max_age)))


def vanished_accidents(raw: DataFrame) -> DataFrame:
    """Accidents whose every line lacks a person, a vehicle or a role.

    One row per vanished accident id: its raw line count (exact repeats
    counted) and how many of its lines name a pedestrian. One aggregation
    keyed on the accident id, with map-side partial aggregation.
    """
    per_accident = raw.groupBy(strict_long(clean_text("id"), "id").alias("id")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean_text("tipo_envolvido") == "Pedestre").alias("pedestrian_rows"),
        F.max(complete().cast("int")).alias("_kept"),
    )
    return per_accident.where("_kept = 0").select("id", "raw_rows", "pedestrian_rows")


# Reference SQL (DuckDB dialect) of the same cleaning, used by the tests as an
# independent statement of what staging holds. ``crash_records`` is a view of
# the landed table. Strict typing is plain casts here, which also fail on a
# malformed id or date.
_WS = r"[\x09-\x0D\x1C-\x20\x85\xA0]"


def _clean_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ('NA', 'N/A', 'NA/NA', '') THEN NULL "
            f"ELSE regexp_replace({c}, '^{_WS}+|{_WS}+\\z', '', 'g') END")


_TYPED_SQL = {
    "id": "CAST(id AS BIGINT)",
    "data_inversa": "CAST(data_inversa AS DATE)",
    "latitude": (r"CASE WHEN regexp_full_match(replace(latitude, ',', '.'), "
                 r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
                 r"THEN TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) END"),
    "longitude": (r"CASE WHEN regexp_full_match(replace(longitude, ',', '.'), "
                  r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
                  r"THEN TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) END"),
    "km": (r"CASE WHEN km IS NOT NULL THEN coalesce(TRY_CAST(regexp_extract(replace(km, ',', '.'), "
           r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE), 0.0) END"),
    "causa_principal": ("CASE WHEN causa_principal = 'Sim' THEN true "
                        "WHEN causa_principal = 'Não' THEN false END"),
    "id_veiculo": "CAST(id_veiculo AS BIGINT)",
    "ano_fabricacao_veiculo": "CAST(ano_fabricacao_veiculo AS BIGINT)",
    "pesid": "CAST(pesid AS BIGINT)",
    "idade": ("CASE WHEN idade IS NOT NULL THEN coalesce(TRY_CAST(regexp_extract(idade, "
              "'^[+-]?[0-9]+') AS BIGINT), 0) END"),
}

STAGING_CTE_SQL = (
    "cleaned AS (SELECT "
    + ", ".join(f"{_clean_sql(c)} AS {c}" for c in REQUIRED_COLUMNS)
    + " FROM crash_records), staging AS (SELECT "
    + ", ".join(f"{_TYPED_SQL.get(c, c)} AS {c}" for c in REQUIRED_COLUMNS)
    + " FROM cleaned WHERE pesid IS NOT NULL AND id_veiculo IS NOT NULL"
    " AND tipo_envolvido IS NOT NULL)"
)

CLEAN_STAGING_SQL = f"WITH {STAGING_CTE_SQL} SELECT * FROM staging"

FILTER_AGE_SQL = (f"WITH {STAGING_CTE_SQL} SELECT * FROM staging "
                  f"WHERE idade IS NOT NULL AND idade <= {MAX_PLAUSIBLE_AGE}")

VANISHED_ACCIDENTS_SQL = (
    "WITH cleaned AS (SELECT "
    + ", ".join(f"{_clean_sql(c)} AS {c}" for c in ["id", "pesid", "id_veiculo", "tipo_envolvido"])
    + " FROM crash_records) SELECT CAST(id AS BIGINT) AS id, count(*) AS raw_rows, "
    "count(*) FILTER (WHERE tipo_envolvido = 'Pedestre') AS pedestrian_rows FROM cleaned "
    "GROUP BY 1 HAVING count(*) FILTER (WHERE pesid IS NOT NULL AND id_veiculo IS NOT NULL "
    "AND tipo_envolvido IS NOT NULL) = 0"
)
