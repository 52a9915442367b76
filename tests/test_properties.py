"""Properties of the cleaning and masking expressions on generated text, against the plain-Python rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intakeflow.functions.text import clean, mask_ninos, squeeze
from intakeflow.operators.cleanse import clean_sort_code
from tests import bruteforce as bf

# Text drawn mostly from white space, separators, digits and letters, where the rules act.
TEXT = st.text(alphabet=st.sampled_from(list(" \t\n\r\x0b\x0c\x00\x1f\xa0​-_aZ09")), max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_clean_and_squeeze_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(clean(F.col("x")).alias("c"), squeeze(F.col("x")).alias("s"), clean_sort_code(F.col("x")).alias("k")).collect()
    for v, r in zip(values, rows):
        assert r.c == bf.clean(v)
        assert r.s == bf.squeeze(v)
        digits = bf.squeeze(v).replace("-", "").replace("_", "")
        assert r.k == "-".join(digits[i : i + 2] for i in range(0, len(digits), 2))


NINO_TEXT = st.text(alphabet=st.sampled_from(list("AbZ0917 <>x")), max_size=30)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NINO_TEXT, min_size=1, max_size=40))
def test_masking_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(mask_ninos(F.col("x")).alias("m"))
    twice = once.select(mask_ninos(F.col("m")).alias("m"))
    assert once.collect() == twice.collect()


def _python_label(nanos: int) -> str:
    units = [("ns", 1000), ("μs", 1000), ("ms", 1000), ("s", 60), ("m", 60), ("h", 24), ("d", 7)]
    recorded = []
    t = nanos
    for unit, base in units:
        if t < base:
            recorded.append(f"{t}{unit}")
            break
        t, rest = divmod(t, base)
        if rest:
            recorded.append(f"{rest}{unit}")
    return " ".join(reversed(recorded[-2:]))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(0, 10**6), st.integers(0, 10**12), st.integers(0, 2**62)), min_size=1, max_size=50))
def test_duration_label_matches_python(spark, values):
    from intakeflow.functions.durations import duration_label

    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r[0] for r in df.select(duration_label(F.col("n"))).collect()]
    assert got == [_python_label(v) for v in values]
