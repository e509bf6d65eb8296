"""Learned risk scores: chance an accident is fatal, chance a person dies.

Features are assembled per accident (or per person-accident) with joins and
grouped aggregations of the model tables and cleaned export lines; sets of
categories per accident (vehicle types, causes, accident types, roles) are
``collect_set`` aggregates, bounded by the category domains, turned into
vectors by ``CountVectorizer``. The pipeline is a Spark ML logistic
regression trained on the accidents (people) whose id is not a multiple of
5 and scored on the rest; the fitted pipeline and its held-out quality are
saved together. No feature uses the severity or any physical state.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    Imputer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import clean_text
from roadlens.plans.store import Model

FATAL = "Fatal"
DEATH = "Óbito"
UNINFORMED = "Não Informado"
HOLDOUT_MODULUS = 5

CONTEXT_CATEGORIES = ["hour", "weekday", "month", "urban", "br", "pista", "sentido", "km_band",
                      "uf", "fase", "tempo"]
CONTEXT_BAGS = ["layouts", "vehicle_types", "causes", "accident_types", "roles"]
# A person's risk: own role, vehicle, sex and age with the accident's
# circumstances; fewer, coarser categories than the accident model, since
# deaths are rare and high-cardinality categories overfit them.
PERSON_CATEGORIES = ["role", "vehicle", "sex", "age_band", "fase", "pista", "tempo", "urban",
                     "uf", "hour"]


def _accident_context(m: Model, raw: DataFrame) -> DataFrame:
    """Per accident: time, place, road, weather, vehicles, causes and accident types."""
    acc = m["Acidente"].select(
        "ID", "TID", "CID",
        F.substring("Horario", 1, 2).alias("hour"),
        F.dayofweek("Data").cast("string").alias("weekday"),
        F.month("Data").cast("string").alias("month"),
    )
    seg = m["Trecho"].select(F.col("ID").alias("TID"), F.col("Area_urbana").cast("string").alias("urban"),
                             F.col("Br").alias("br"), F.col("Tipo_pista").alias("pista"),
                             F.col("Sentido_via").alias("sentido"), "MID",
                             (F.floor(F.col("Km") / 100) * 100).cast("string").alias("km_band"))
    town = m.small("Municipio").select(F.col("ID").alias("MID"), F.col("UF").alias("uf"))
    weather = m.small("Condicao_climatica").select(F.col("ID").alias("CID"),
                                                   F.col("Fase_dia").alias("fase"),
                                                   F.col("Descricao").alias("tempo"))
    layouts = m["Tracado_via"].groupBy("TID").agg(F.collect_set("Tipo").alias("layouts"))
    vehicles = (m["Envolveu_veiculo"].join(m["Veiculo"].select(F.col("ID").alias("VID"), "Tipo"), "VID")
                .groupBy(F.col("AID").alias("ID")).agg(F.count(F.lit(1)).alias("n_vehicles"),
                                                      F.collect_set("Tipo").alias("vehicle_types")))
    causes = (m["Tem_causa"].join(m.small("Causa").select(F.col("ID").alias("CID"), "Descricao"), "CID")
              .groupBy(F.col("AID").alias("ID")).agg(F.collect_set("Descricao").alias("causes")))
    # Lines that cleaning drops may have ids of any form; they belong to no accident of the model.
    lines = raw.select(clean_text("id").try_cast("long").alias("ID"),
                       clean_text("tipo_acidente").alias("t"), clean_text("tipo_envolvido").alias("r"))
    kinds = lines.groupBy("ID").agg(F.collect_set("t").alias("accident_types"),
                                    F.collect_set("r").alias("roles"))
    people = m["Envolveu_vitima"].groupBy(F.col("AID").alias("ID")).agg(
        F.count(F.lit(1)).alias("n_people"))
    ctx = (acc.join(seg, "TID", "left").join(town, "MID", "left").join(weather, "CID", "left")
           .join(layouts, "TID", "left").join(vehicles, "ID", "left").join(causes, "ID", "left")
           .join(kinds, "ID", "left").join(people, "ID", "left"))
    empty = F.array().cast("array<string>")
    return ctx.select(
        "ID", "hour", "weekday", "month", "urban", "br", "pista", "sentido", "km_band", "uf",
        "fase", "tempo",
        F.coalesce("n_vehicles", F.lit(0)).cast("double").alias("n_vehicles"),
        F.coalesce("n_people", F.lit(0)).cast("double").alias("n_people"),
        *[F.coalesce(c, empty).alias(c) for c in CONTEXT_BAGS],
    )




def _pipeline(categories: list[str], bags: list[str], numeric: list[str], label: str,
              reg: float = 0.01) -> Pipeline:
    stages = [StringIndexer(inputCols=categories, outputCols=[f"{c}_ix" for c in categories],
                            handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categories],
                                outputCols=[f"{c}_oh" for c in categories], handleInvalid="keep"))
    for b in bags:
        stages.append(CountVectorizer(inputCol=b, outputCol=f"{b}_v", minDF=2.0, binary=True))
    stages.append(Imputer(inputCols=numeric, outputCols=[f"{n}_i" for n in numeric]))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_oh" for c in categories] + [f"{b}_v" for b in bags]
        + [f"{n}_i" for n in numeric], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                                     elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages)


def _no_blank_names(data: DataFrame, categories: list[str], bags: list[str]) -> DataFrame:
    """Blank category values become a visible token (ML attribute names cannot be empty)."""
    for c in categories:
        data = data.withColumn(c, F.when(F.col(c) == "", F.lit("(blank)")).otherwise(F.col(c)))
    for b in bags:
        bag = F.coalesce(F.col(b), F.array().cast("array<string>"))
        data = data.withColumn(b, F.filter(bag, lambda x: x != ""))
    return data


def _fit_and_score(spark: SparkSession, data: DataFrame, holdout: F.Column, pipeline: Pipeline,
                   keys: list[str], label: str,
                   model_path: str | None) -> tuple[DataFrame, dict]:
    # The features feed several estimator passes: keep them once (memory and
    # disk, recomputed from lineage if an executor is lost).
    data = data.withColumn("_holdout", holdout).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(~F.col("_holdout"))
    test = data.where(F.col("_holdout"))
    fitted = pipeline.fit(train)
    scored = fitted.transform(test).select(
        *keys, label, vector_to_array("probability")[1].alias("p"))
    if model_path:
        fitted.write().overwrite().save(f"{model_path}/pipeline")
        scored.write.mode("overwrite").parquet(f"{model_path}/scores")
        scored = spark.read.parquet(f"{model_path}/scores")
    else:
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol=label,
                                        metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(F.avg("p").alias("mean_p"), F.avg(label).alias("share"),
                       F.count(F.lit(1)).alias("rows")).first()
    quality = {"auc": auc, "mean_p": stats["mean_p"], "positive_share": stats["share"],
               "held_out_rows": stats["rows"]}
    data.unpersist()
    if model_path:
        spark.createDataFrame([(json.dumps(quality),)], "quality string").write.mode(
            "overwrite").text(f"{model_path}/quality")
    return scored, quality


def fatal_accident_model(spark: SparkSession, m: Model, raw: DataFrame,
                         model_path: str | None = None) -> tuple[DataFrame, dict]:
    """Train on accidents with ID % 5 != 0, score the rest: ``ID, label, p_fatal``."""
    labels = m["Acidente"].select("ID", (F.col("Classificacao") == FATAL).cast("int").alias("label"))
    data = labels.join(_accident_context(m, raw), "ID")
    data = _no_blank_names(data, CONTEXT_CATEGORIES, CONTEXT_BAGS)
    pipe = _pipeline(CONTEXT_CATEGORIES, CONTEXT_BAGS, ["n_vehicles", "n_people"], "label")
    scored, quality = _fit_and_score(spark, data, F.col("ID") % HOLDOUT_MODULUS == 0, pipe,
                                     ["ID"], "label", model_path)
    return scored.select("ID", "label", F.col("p").alias("p_fatal")), quality


def death_risk_model(spark: SparkSession, m: Model, staging: DataFrame, raw: DataFrame,
                     model_path: str | None = None) -> tuple[DataFrame, dict]:
    """Train on people with PID % 5 != 0, score the rest: ``PID, AID, label, p_death``."""
    people = m["Envolveu_vitima"].where(
        F.col("Estado_fisico").isNotNull() & (F.col("Estado_fisico") != UNINFORMED)
    ).select("PID", "AID", "Idade", (F.col("Estado_fisico") == DEATH).cast("int").alias("label"))
    own = staging.groupBy(F.col("pesid").alias("PID"), F.col("id").alias("AID")).agg(
        F.max("tipo_envolvido").alias("role"), F.max("tipo_veiculo").alias("vehicle"),
        F.max("sexo").alias("sex"),
        F.max("ano_fabricacao_veiculo").cast("double").alias("year"),
    )
    ctx = _accident_context(m, raw).withColumnRenamed("ID", "AID")
    data = (people.join(own, ["PID", "AID"], "left").join(ctx, "AID", "left")
            .withColumn("age", F.when(F.col("Idade").between(0, 116), F.col("Idade")).cast("double"))
            .withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("string")))
    data = _no_blank_names(data, PERSON_CATEGORIES, CONTEXT_BAGS)
    pipe = _pipeline(PERSON_CATEGORIES, CONTEXT_BAGS, ["year", "n_vehicles", "n_people"], "label",
                     reg=0.05)
    scored, quality = _fit_and_score(spark, data, F.col("PID") % HOLDOUT_MODULUS == 0, pipe,
                                     ["PID", "AID"], "label", model_path)
    return scored.select("PID", "AID", "label", F.col("p").alias("p_death")), quality
