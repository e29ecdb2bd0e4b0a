"""Property-based checks of decimal parsing and test-seat quotas against plain-Python statements."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse_decimal
from fleetlens.operators import training

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    return float(t) if DECIMAL.fullmatch(t) else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\s{0,2}[+-]?[0-9]{1,6}([.,][0-9]{0,4})?([eE][+-]?[0-9]{1,2})?\s{0,2}", fullmatch=True),
    st.sampled_from(["", " ", "NaN", "nan", "N/A", "inf", "-Infinity", "1.5d", "0x1A", "ERR timeout", "1e", ".5", "5.", "+.5e-3"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_decimal_matches_python(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(parse_decimal(F.col("t")).alias("x")).collect()
    for v, r in zip(values, rows):
        want = _python_parse(v)
        assert (r.x is None and want is None) or (r.x is not None and want is not None and math.isclose(r.x, want, rel_tol=1e-15))


def _quotas(sizes):
    n = sum(sizes.values())
    t = math.ceil(n * 20 / 100)
    floors = {c: (t * k) // n for c, k in sizes.items()}
    left = t - sum(floors.values())
    order = sorted(sizes, key=lambda c: (-((t * sizes[c]) % n), sizes[c], c))
    return {c: floors[c] + (1 if i < left else 0) for i, c in enumerate(order)}


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(0, 2), st.integers(1, 5000), min_size=1, max_size=3))
def test_quotas_match_largest_remainder(spark, sizes):
    counts = spark.createDataFrame(list(sizes.items()), "label int, n_class bigint")
    got = {r.label: r.quota for r in training.test_quotas(counts).collect()}
    assert got == _quotas(sizes)
    assert sum(got.values()) == math.ceil(sum(sizes.values()) * 0.2)
