"""Flattening against a plain-Python statement of it, on generated documents, and its plan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tickerflow.plans.documents import format_landed, format_outcomes

MEASURES = ("close", "high", "low", "open", "volume")

ints = st.one_of(st.none(), st.integers(min_value=0, max_value=2_000_000_000))
prices = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 4)))


@st.composite
def documents(draw):
    ts = draw(st.lists(ints, max_size=6))
    quotes = []
    for _ in range(draw(st.integers(min_value=1, max_value=3))):
        q = {m: draw(st.lists(ints if m == "volume" else prices, max_size=6)) for m in MEASURES}
        quotes.append(q)
    return {"meta": {"symbol": draw(st.sampled_from(["A", "^B", "0700"]))}, "timestamp": ts, "indicators": {"quote": quotes}}


def expected_rows(doc):
    out = []
    for q in doc["indicators"]["quote"]:
        cols = [doc["timestamp"]] + [q[m] for m in MEASURES]
        for values in itertools.zip_longest(*cols):
            ts = values[0]
            day = None if ts is None else dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86400)
            fixed = [None if v is None else float(v) for v in values[1:5]]
            out.append((doc["meta"]["symbol"], ts, *fixed, values[5], day))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(documents(), min_size=1, max_size=4))
def test_flattening_matches_zip_longest(spark, docs):
    rows = [(i, dt.date(2024, 1, 2), f"k{i}", json.dumps(d)) for i, d in enumerate(docs)]
    landed = spark.createDataFrame(rows, "payload_id bigint, run_date date, object_key string, payload string")
    bars, rejects = format_landed(landed)
    got = [tuple(r) for r in bars.select("symbol", "timestamp", "close", "high", "low", "open", "volume", "date").collect()]
    want = [r for d in docs for r in expected_rows(d)]
    assert rejects.count() == 0
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_formatting_plan_is_narrow(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/landed_payloads.parquet")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        format_outcomes(landed).explain(mode="formatted")
        format_landed(landed)[0].explain(mode="formatted")
    plan = out.getvalue()
    assert "Exchange" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "Generate" in plan
