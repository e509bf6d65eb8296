"""Ad-hoc SQL over the model tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.store import Model


def run_sql(spark: SparkSession, m: Model, text: str, /, **params: Any) -> DataFrame:
    """Run a caller's SQL over the model tables, registered as views.

    Parameters are bound by name (``:name`` in the text), never pasted into
    the text, so values need no quoting or escaping.
    """
    m.register_views(spark)
    return spark.sql(text, args=params or None)


# Example ad-hoc query: accidents and deaths per month and severity since a
# date, the kind of question analysts ask of the model.
MONTHLY_SEVERITY_SQL = """
SELECT date_trunc('MONTH', a.Data) AS month, a.Classificacao,
       count(DISTINCT a.ID) AS accidents,
       count(ev.PID) AS deaths
FROM Acidente a
LEFT JOIN Envolveu_vitima ev ON ev.AID = a.ID AND ev.Estado_fisico = :death
WHERE a.Data >= :since
GROUP BY 1, 2
"""
