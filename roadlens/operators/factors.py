"""How much each circumstance raises a person's odds of dying when all others are equal."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import clean_text
from roadlens.operators.clean import typed_columns

DEATH, UNINFORMED, PEDESTRIAN = "Óbito", "Não Informado", "Pedestre"
FACTORS = ["tipo_veiculo", "condicao_metereologica", "fase_dia", "tipo_pista", "uso_solo", "sexo", "idade"]
#: Weight of the summed squares of the coefficients beside the mean log loss.
PENALTY = 0.00005
OLDEST = 116


def people_at_risk(landed: DataFrame) -> DataFrame:
    """(factors, died) of each person of an accident whose state is known, people without a vehicle too."""
    named = clean_text("pesid").isNotNull() & clean_text("tipo_envolvido").isNotNull() & clean_text("id").isNotNull()
    lines = landed.where(named).select(*typed_columns())
    people = lines.groupBy("id", "pesid").agg(
        *(F.min(c).alias(c) for c in [*FACTORS, "tipo_envolvido", "estado_fisico"]))
    age = F.when(F.col("idade").between(0, OLDEST), (F.floor(F.col("idade") / 10) * 10).cast("string"))
    vehicle = F.when(F.col("tipo_envolvido") == PEDESTRIAN, F.lit(PEDESTRIAN)).otherwise(F.col("tipo_veiculo"))
    return people.where(F.col("estado_fisico") != UNINFORMED).select(
        (F.col("estado_fisico") == DEATH).cast("int").alias("died"),
        *({"idade": age, "tipo_veiculo": vehicle}.get(c, F.col(c)).alias(c) for c in FACTORS))


def death_risk_factors(landed: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each factor's values with their people, deaths and odds of dying against the factor's most frequent value.

    A logistic regression holds the other factors equal. People who are alike in all factors are one row with a
    weight, so the fit doesn't grow with their number. Null is a value.
    """
    alike = people_at_risk(landed).groupBy(*FACTORS, "died").agg(F.count(F.lit(1)).alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK)
    values = alike.select("died", "n", F.inline(F.array(*(
        F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in FACTORS)))).groupBy("factor", "value").agg(
        F.sum("n").alias("people"), F.sum(F.col("n") * F.col("died")).alias("deaths"))
    # The most frequent value is the first; of equally frequent ones that in order.
    rank = Window.partitionBy("factor").orderBy(F.desc("people"), F.asc_nulls_first("value"))
    values = values.withColumn("place", F.row_number().over(rank) - 1).persist(StorageLevel.MEMORY_AND_DISK)
    data = alike
    for c in FACTORS:
        own = values.where(F.col("factor") == c).select(F.col("value").alias("_value"), F.col("place").alias(f"{c}_at"))
        data = data.join(own, F.col(c).eqNullSafe(F.col("_value"))).drop("_value")
    total = values.where(F.col("factor") == FACTORS[0]).agg(F.sum("people"), F.sum("deaths")).first()
    if not total[1] or total[0] == total[1]:
        return values.select("factor", "value", "people", "deaths", F.lit(None).cast("double").alias("odds_ratio"))

    encoder = OneHotEncoder(inputCols=[f"{c}_at" for c in FACTORS], outputCols=[f"{c}_v" for c in FACTORS], dropLast=False)
    encoded = encoder.fit(data).transform(data)
    rows = VectorAssembler(inputCols=[f"{c}_v" for c in FACTORS], outputCol="features").transform(encoded)
    fitted = LogisticRegression(labelCol="died", weightCol="n", regParam=2 * penalty, elasticNetParam=0.0, standardization=False,
                                maxIter=1000, tol=1e-12).fit(rows)
    sizes = {r[0]: r[1] for r in values.groupBy("factor").count().collect()}
    starts, start = [], 0
    for c in FACTORS:
        starts.append((c, start))
        start += sizes[c]
    spark = landed.sparkSession
    coefficients = spark.createDataFrame(
        [(c, k, float(fitted.coefficients[s + k] - fitted.coefficients[s])) for c, s in starts for k in range(sizes[c])],
        "factor string, place int, apart double")
    return values.join(coefficients, ["factor", "place"]).select(
        "factor", "value", "people", "deaths", F.exp("apart").alias("odds_ratio"))
