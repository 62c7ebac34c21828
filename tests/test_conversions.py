"""Field conversions of the cleaning step against a plain-Python statement of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantmetrics.operators.ingest import to_boolean_text, to_double_text, to_int_text

SPACE = " \t\n\r\x0b\x0c"


def py_int(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    m = re.fullmatch(r"([+-]?\d+)(\.\d*)?", t, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None


def py_double(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, flags=re.ASCII):
        return None
    return float(t)


def py_bool(text):
    if text is None:
        return None
    t = text.strip(SPACE).lower()
    return True if t in {"t", "true", "y", "yes", "1"} else False if t in {"f", "false", "n", "no", "0"} else None


# Made-up field texts: numbers in many spellings, words, padding and junk.
pieces = st.sampled_from(["", " ", "\t", "+", "-", ".", "0", "7", "12", "2147483647", "2147483648", "3000000000",
                          "e", "E", "3", "%", ",", "1e3", "yes", "No", "T", "f", "Y", "2", "hot", "n/a"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join))


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_conversions_match_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = df.select("t", to_int_text(F.col("t")).alias("i"), to_double_text(F.col("t")).alias("d"),
                    to_boolean_text(F.col("t")).alias("b")).collect()
    for row in out:
        assert row["i"] == py_int(row["t"]), row
        assert row["d"] == py_double(row["t"]), row
        assert row["b"] == py_bool(row["t"]), row
