"""Filters keep rows as they came, whatever their columns are called and whatever bytes their texts hold."""

import pytest
from pyspark.sql import functions as F

from roadlens.llm.contamination import drop_contaminated, find_test_items
from roadlens.llm.licenses import find_licenses
from roadlens.llm.packing import pack_documents
from roadlens.llm.substring import remove_repeated_passages
from roadlens.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity

BIG = (1 << 63) - 5


@pytest.fixture
def docs(spark):
    """Made-up rows: a stray Latin-1 byte, a null text, ids near the limit and columns named like results."""
    rows = spark.createDataFrame([(BIG, "6120E920637261736820666F6F6C", 1), (None, None, 2), (BIG + 1, "6869", 3)],
                                 "doc_id long, hex string, score int")
    return rows.select("doc_id", F.unhex("hex").cast("string").alias("text"), "score",
                       F.lit("m").alias("matches"), F.lit("c").alias("clean_text"), F.lit(7).alias("items"))


def test_toxic_rows_go(docs):
    kept = drop_toxic(docs, ToxicityModel({"fool": 9.0}, (-2.0, 4.0, 0.0)))
    assert kept.dtypes == docs.dtypes
    assert sorted(r.score for r in kept.collect()) == [2, 3] and kept.where("text IS NULL").count() == 1


def test_contaminated_rows_go(spark, docs):
    benchmark = spark.createDataFrame([("i", "crash fool")], "item_id string, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.dtypes == docs.dtypes and sorted(r.score for r in kept.collect()) == [2, 3]
    marked = {r.score: r for r in find_test_items(docs, benchmark).collect()}
    assert marked[1].clean_text == "a � " and marked[2].clean_text is None


def test_stray_bytes_and_great_ids(docs):
    assert {r.doc_id for r in remove_repeated_passages(docs).collect()} == {BIG, BIG + 1, None}
    assert {r.doc_id for r in pack_documents(docs).collect()} == {BIG, BIG + 1, None}
    assert find_licenses(docs).count() == 3
    assert fit_toxicity(docs, F.lit(1)).lexicon == {}
