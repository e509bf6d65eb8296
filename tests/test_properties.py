"""Property tests: the JVM cleaning expressions against plain Python statements of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions.text import clean_text, decimal_comma_number, lenient_int, lenient_real

# Latin-1 text mixing digits, signs, separators and every white-space character.
LATIN1 = st.text(
    alphabet=st.sampled_from(list("0123456789+-.,eEaNA/ xyzÃé") + ["\t", "\n", "\x0b", "\x0c",
                                                                   "\r", "\x1c", "\x1f",
                                                                   "\x85", "\xa0"]),
    max_size=12,
)
VALUES = st.lists(st.one_of(st.none(), LATIN1, st.sampled_from(["NA", "N/A", "NA/NA", "", " NA "])),
                  min_size=1, max_size=40)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def python_clean(v):
    return None if v is None or v in ("NA", "N/A", "NA/NA", "") else v.strip()


def python_int(v):
    if v is None:
        return None
    m = re.match(r"[+-]?[0-9]+", v)
    if not m:
        return 0
    n = int(m.group(0))
    return n if -2 ** 63 <= n < 2 ** 63 else 0


def python_real(v):
    if v is None:
        return None
    m = re.match(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v.replace(",", "."))
    return float(m.group(0)) if m else 0.0


def python_number(v):
    if v is None:
        return None
    t = v.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@SETTINGS
@given(values=VALUES)
def test_clean_text_matches_python(spark, values):
    assert run(spark, values, clean_text) == [python_clean(v) for v in values]


@SETTINGS
@given(values=VALUES)
def test_lenient_numbers_match_python(spark, values):
    cleaned = [python_clean(v) for v in values]
    assert run(spark, cleaned, lenient_int) == [python_int(v) for v in cleaned]
    assert run(spark, cleaned, lenient_real) == [python_real(v) for v in cleaned]
    assert run(spark, cleaned, decimal_comma_number) == [python_number(v) for v in cleaned]
