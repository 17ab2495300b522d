"""Edge-case chart documents and envelopes, judged and flattened.

All documents below are made up for the tests; they exercise null elements,
arrays of unequal length, repeated quote blocks, empty arrays, unknown fields,
escaped tickers, numeric tickers around UTC midnight, and every reject reason.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerflow.functions.json import health_is_available
from tickerflow.operators.parse import first_result, judge_responses, parse_documents, parse_responses
from tickerflow.plans.documents import format_landed, format_outcomes, split_outcomes

ACCEPTED = [
    '{"meta":{"symbol":"PLAIN"},"timestamp":[1704205800,1704292200],"indicators":{"quote":[{"close":[10.5,11.0],"high":[11.0,11.5],"low":[9.5,10.25],"open":[10.0,10.5],"volume":[100,3000000000]}]}}',
    '{"meta":{"symbol":"NULLS"},"timestamp":[1704205800],"indicators":{"quote":[{"close":[null],"high":[null],"low":[null],"open":[null],"volume":[null]}]}}',
    '{"meta":{"symbol":"SHORT"},"timestamp":[1704205800,1704292200],"indicators":{"quote":[{"close":[2.5,2.75],"high":[3],"low":[1],"open":[2],"volume":[7]}]}}',
    '{"meta":{"symbol":"LONG"},"timestamp":[1704205800],"indicators":{"quote":[{"close":[2.5,2.75],"high":[3],"low":[1],"open":[2],"volume":[7]}]}}',
    '{"meta":{"symbol":"TWO"},"timestamp":[1704205800],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":[1]},{"close":[2],"high":[2],"low":[2],"open":[2],"volume":[2]}]}}',
    '{"meta":{"symbol":"EMPTY"},"timestamp":[],"indicators":{"quote":[{"close":[],"high":[],"low":[],"open":[],"volume":[]}]}}',
    '{"meta":{"symbol":"^IDX","name":"Société"},"timestamp":[1709217000],"indicators":{"quote":[{"volume":[0],"open":[185.5],"low":[184.0],"high":[186.0],"close":[185.63999938964844]}],"extra":[1]}}',
    '{"meta":{"symbol":"0700"},"timestamp":[1704153599,1704153600],"indicators":{"quote":[{"close":[1,2],"high":[1,2],"low":[1,2],"open":[1,2],"volume":[1,2]}]}}',
    '{\n  "meta": {"symbol": "PRETTY"},\n  "timestamp": [1704205800],\n  "indicators": {"quote": [{"close": [1], "high": [1], "low": [1], "open": [1], "volume": [1]}]}\n}',
]

D2, D3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
EXPECTED_UTC = [
    ("PLAIN", 1704205800, 10.5, 11.0, 9.5, 10.0, 100, D2),
    ("PLAIN", 1704292200, 11.0, 11.5, 10.25, 10.5, 3000000000, D3),
    ("NULLS", 1704205800, None, None, None, None, None, D2),
    ("SHORT", 1704205800, 2.5, 3.0, 1.0, 2.0, 7, D2),
    ("SHORT", 1704292200, 2.75, None, None, None, None, D3),
    ("LONG", 1704205800, 2.5, 3.0, 1.0, 2.0, 7, D2),
    ("LONG", None, 2.75, None, None, None, None, None),
    ("TWO", 1704205800, 1.0, 1.0, 1.0, 1.0, 1, D2),
    ("TWO", 1704205800, 2.0, 2.0, 2.0, 2.0, 2, D2),
    ("^IDX", 1709217000, 185.63999938964844, 186.0, 184.0, 185.5, 0, dt.date(2024, 2, 29)),
    ("0700", 1704153599, 1.0, 1.0, 1.0, 1.0, 1, dt.date(2024, 1, 1)),
    ("0700", 1704153600, 2.0, 2.0, 2.0, 2.0, 2, dt.date(2024, 1, 2)),
    ("PRETTY", 1704205800, 1.0, 1.0, 1.0, 1.0, 1, D2),
]

REJECTED = [
    ('{"meta":{"symbol":"CUT"},"timestamp":[17042', "malformed"),
    ('{"meta":{"symbol":"FRAC"},"timestamp":[1704205800],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":[2.5]}]}}', "malformed"),
    ('{"meta":{"symbol":"QVOL"},"timestamp":[1704205800],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":["7"]}]}}', "malformed"),
    ('{"meta":{"symbol":"QCLOSE"},"timestamp":[1704205800],"indicators":{"quote":[{"close":["1.5"],"high":[1],"low":[1],"open":[1],"volume":[7]}]}}', "malformed"),
    ('{"meta":{"symbol":42},"timestamp":[1704205800],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":[1]}]}}', "malformed"),
    ('[{"meta":{"symbol":"ARR"}}]', "malformed"),
    ('{"meta":{},"timestamp":[1704205800],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":[1]}]}}', "no_symbol"),
    ('{"meta":{"symbol":null},"timestamp":[1],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":[1]}]}}', "no_symbol"),
    ('{"meta":{"symbol":"NOTS"},"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":[1]}]}}', "no_timestamp"),
    ('{"meta":{"symbol":"NOQ"},"timestamp":[1704205800],"indicators":{"quote":[]}}', "no_quote"),
    ('{"meta":{"symbol":"NOIND"},"timestamp":[1704205800]}', "no_quote"),
    ('{"meta":{"symbol":"NOVOL"},"timestamp":[1704205800],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1]}]}}', "missing_measure"),
    ('{"meta":{"symbol":"NULLVOL"},"timestamp":[1],"indicators":{"quote":[{"close":[1],"high":[1],"low":[1],"open":[1],"volume":null},{"close":[1],"high":[1],"low":[1],"open":[1]}]}}', "missing_measure"),
]


def _landed(spark, docs):
    rows = [(i, dt.date(2024, 1, 2), f"k{i}", d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "payload_id bigint, run_date date, object_key string, payload string")


def _bars(bars):
    cols = ["symbol", "timestamp", "close", "high", "low", "open", "volume", "date"]
    return sorted([tuple(r) for r in bars.select(*cols).collect()], key=repr)


def test_accepted_documents_flatten_to_expected_bars(spark):
    bars, rejects = format_landed(_landed(spark, ACCEPTED))
    assert rejects.count() == 0
    assert _bars(bars) == sorted(EXPECTED_UTC, key=repr)


def test_named_zone_moves_dates(spark):
    bars, _ = format_landed(_landed(spark, ACCEPTED), tz="America/New_York")
    dates = {r.timestamp: r.date for r in bars.filter(F.col("symbol") == "0700").collect()}
    assert dates == {1704153599: dt.date(2024, 1, 1), 1704153600: dt.date(2024, 1, 1)}


def test_results_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        bars, _ = format_landed(_landed(spark, ACCEPTED))
        assert _bars(bars) == sorted(EXPECTED_UTC, key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("doc,reason", REJECTED, ids=[r for _, r in REJECTED])
def test_rejected_documents_get_their_reason(spark, doc, reason):
    judged = parse_documents(_landed(spark, [doc])).collect()
    assert judged[0].reason == reason


def test_rejected_documents_give_no_bars(spark):
    bars, rejects = format_landed(_landed(spark, [d for d, _ in REJECTED]))
    assert bars.count() == 0
    assert rejects.count() == len(REJECTED)


ENVELOPES = [
    ('{"chart":{"result":[%s,%s],"error":null}}' % (ACCEPTED[0], ACCEPTED[4]), None, "PLAIN"),
    ('{"chart":{"error":null,"result":[%s]}}' % ACCEPTED[7], None, "0700"),
    ('{"chart":{"result":null,"error":{"code":"Not Found"}}}', "no_result", None),
    ('{"chart":{"result":[]}}', "no_result", None),
    ('{"chart":{"result":5}}', "no_result", None),
    ("{}", "no_result", None),
    ("Too Many Requests", "malformed", None),
    ('{"chart":{"result":[' + ACCEPTED[0][:60], "malformed", None),
    (None, "malformed", None),
    ('{"chart":{"result":[%s]}}' % REJECTED[1][0], "malformed", None),
]


def test_envelopes(spark):
    rows = [(i, dt.date(2024, 1, 2), "X", dt.datetime(2024, 1, 2), b) for i, (b, _, _) in enumerate(ENVELOPES)]
    df = spark.createDataFrame(rows, "response_id bigint, run_date date, requested_symbol string, fetched_at timestamp, body string")
    got = {r.response_id: (r.reason, r.symbol if r.reason is None else None) for r in parse_responses(df).collect()}
    assert got == {i: (reason, sym) for i, (_, reason, sym) in enumerate(ENVELOPES)}


def test_first_result_keeps_the_whole_first_document(spark):
    body = '{"chart":{"result":[%s,%s]}}' % (ACCEPTED[6], ACCEPTED[0])
    out = spark.createDataFrame([(body,)], "body string").select(first_result(F.col("body")).alias("p")).first().p
    assert json.loads(out) == json.loads(ACCEPTED[6])
    assert "Société" in out


@pytest.mark.parametrize(
    "body,available",
    [
        ('{"finance":{"result":null}}', True),
        ('{ "finance" : { "error": null, "result" : null } }', True),
        ('{"finance":{"result":[1]}}', False),
        ('{"finance":{"result":[]}}', False),
        ('{"finance":{}}', False),
        ("{}", False),
        ("<html>", False),
        ("", False),
        (None, False),
        ('{"finance":null}', False),
    ],
)
def test_availability_gate(spark, body, available):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(health_is_available(F.col("body")).alias("a")).first().a is available


def test_one_parse_judging_equals_the_two_step_path(spark):
    bodies = [b for b, _, _ in ENVELOPES]
    bodies += ['{"chart":{"result":[%s]}}' % d for d, _ in REJECTED if d.startswith("{")]
    bodies += ['{"chart":{"result":[%s, {"meta": 5}]}}' % ACCEPTED[0], '{"chart":{"result":[null]}}', '{"chart":5}']
    rows = [(i, dt.date(2024, 1, 2), "X", dt.datetime(2024, 1, 2), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id bigint, run_date date, requested_symbol string, fetched_at timestamp, body string")
    fast = {r.response_id: (r.reason, r.symbol) for r in judge_responses(df).collect()}
    exact = {r.response_id: (r.reason, r.symbol) for r in parse_responses(df).collect()}
    assert fast == exact


def test_one_pass_outcomes_split_into_bars_rejects_and_empty_symbols(spark):
    docs = ACCEPTED + [d for d, _ in REJECTED]
    bars, rejects, emptied = split_outcomes(format_outcomes(_landed(spark, docs)))
    assert _bars(bars) == sorted(EXPECTED_UTC, key=repr)
    assert sorted(r.reason for r in rejects.collect()) == sorted(r for _, r in REJECTED)
    assert [r.symbol for r in emptied.collect()] == ["EMPTY"]
