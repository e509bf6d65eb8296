"""Column functions: cleaning, lenient and strict typing, keys, hexagons."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_m, hex_cell, hex_center
from roadlens.functions.keys import surrogate_key
from roadlens.functions.text import (
    clean_text,
    decimal_comma_number,
    lenient_int,
    lenient_real,
    normalize_header_name,
    strict_date,
    strict_long,
    yes_no_flag,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_sentinels_and_padding(spark):
    values = ["NA", "N/A", "NA/NA", "", None, " NA ", "  ", "x\t", "\xa0x", "\x85x\x1c", "a b"]
    assert one_col(spark, values, clean_text) == [
        None, None, None, None, None, "NA", "", "x", "x", "x", "a b"]


def test_lenient_int(spark):
    assert one_col(spark, ["12abc", "12.7", "abc", "1e2", None, "-1", "35 anos", "+7"],
                   lenient_int) == [12, 12, 0, 1, None, -1, 35, 7]


def test_lenient_real(spark):
    assert one_col(spark, ["1,5", "1.234,5", "abc", "1e2", None, "123"], lenient_real) == [
        1.5, 1.234, 0.0, 100.0, None, 123.0]


def test_decimal_comma_number_whole_text_only(spark):
    assert one_col(spark, ["-19,9", "-19,90", "-1O,5", "12,3x", None, "1e2"],
                   decimal_comma_number) == [-19.9, -19.9, None, None, None, 100.0]


def test_yes_no_flag(spark):
    assert one_col(spark, ["Sim", "Não", "Ignorado", None], yes_no_flag) == [True, False, None, None]


def test_strict_long_accepts_integral_scientific(spark):
    assert one_col(spark, ["1e+05", "42", None], lambda c: strict_long(c, "id")) == [
        100000, 42, None]


def test_strict_long_fails_on_junk(spark):
    with pytest.raises(Exception, match="not a whole number"):
        one_col(spark, ["x"], lambda c: strict_long(c, "id"))


def test_strict_date_fails_on_junk(spark):
    assert one_col(spark, ["2024-03-01", None], lambda c: strict_date(c, "d"))[1] is None
    with pytest.raises(Exception, match="not an ISO date"):
        one_col(spark, ["01/03/2024"], lambda c: strict_date(c, "d"))


def test_header_names(spark):
    assert one_col(spark, [" b c ", "\tclassificacao acidente\xa0", "a\tb"],
                   normalize_header_name) == ["b_c", "classificacao_acidente", "a\tb"]


def test_surrogate_key_is_stable_and_null_aware(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a", "")],
                               "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[2]
    assert len({keys[0], keys[1], keys[3]}) == 3
    assert all(0 <= k < 2 ** 60 for k in keys)


def test_hex_cell_is_nearest_centre(spark):
    rng = np.random.default_rng(3)
    lat = rng.uniform(-30, 0, 3000)
    lon = rng.uniform(-60, -35, 3000)
    radius, lat0 = 10_000.0, -15.0
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lat, lon)], "lat double, lon double")
    q, r = hex_cell(F.col("lat"), F.col("lon"), radius, lat0)
    rows = df.select("lat", "lon", q.alias("q"), r.alias("r")).collect()
    R, cos0 = 6_371_000.0, math.cos(math.radians(lat0))

    def dist2(x, y, q_, r_):
        return (x - radius * math.sqrt(3) * (q_ + r_ / 2)) ** 2 + (y - radius * 1.5 * r_) ** 2

    for row in rows:
        x = R * math.radians(row.lon) * cos0
        y = R * math.radians(row.lat)
        nearest = min(dist2(x, y, row.q + dq, row.r + dr) for dq in range(-2, 3) for dr in range(-2, 3))
        assert dist2(x, y, row.q, row.r) <= nearest + 1e-3


def test_hex_center_round_trip(spark):
    df = spark.createDataFrame([(3, -4)], "q long, r long")
    lat, lon = hex_center(F.col("q"), F.col("r"), 100.0, -15.0)
    back_q, back_r = hex_cell(lat, lon, 100.0, -15.0)
    assert tuple(df.select(back_q, back_r).first()) == (3, -4)


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(haversine_m("a", "b", "c", "d")).first()[0]
    assert abs(d - 6_371_000 * math.pi / 180) < 1e-6
