"""Property tests: generated inputs, checked in one Spark job per property against plain Python."""

import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions.numeric import round_ratio_half_away
from martwright.functions.text import fold, strip_suffixes, trim_token

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Place-like names built from a few syllables, suffix words and accented letters.
PIECES = st.sampled_from(["Al", "der", " city", " town", " CDP", " City", "é", "Ö", "  ", "x", " village"])
NAMES = st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=1, max_size=60)


def python_trim_token(text: str, token: str) -> str:
    while text.startswith(token):
        text = text[len(token):]
    while text.endswith(token):
        text = text[: -len(token)]
    return text


def python_fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@SETTINGS
@given(names=NAMES)
def test_trim_token_matches_whole_token_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r.r for r in df.select(trim_token("v", " city").alias("r")).collect()]
    assert got == [python_trim_token(n, " city") for n in names]


@SETTINGS
@given(names=NAMES)
def test_suffix_stripping_is_idempotent_after_all_tokens(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "v string")
    once = df.select(strip_suffixes("v").alias("v"))
    twice = once.select(strip_suffixes("v").alias("w"), "v")
    for r in twice.collect():
        assert python_trim_token(python_trim_token(python_trim_token(r.v, " city"), " town"), " CDP") == r.w


@SETTINGS
@given(names=NAMES)
def test_fold_matches_decomposition_rule_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "v string")
    rows = df.select(fold("v").alias("a"), fold(fold("v")).alias("b")).collect()
    assert [r.a for r in rows] == [python_fold(n) for n in names]
    assert all(r.a == r.b for r in rows)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=80),
       scale=st.integers(0, 4))
def test_exact_rounding_matches_decimal_half_up(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(round_ratio_half_away(F.col("n"), F.col("d"), scale).alias("r")).collect()]
    quantum = Decimal(1).scaleb(-scale)
    want = [(Decimal(n) / Decimal(d)).quantize(quantum, rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want
