"""Text behind a JSON value, extreme timestamps, odd folder names and a closed gate.

All bodies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerflow.functions import dates, paths
from tickerflow.functions.json import health_is_available, normalize_json
from tickerflow.operators.parse import judge_responses, parse_documents, parse_responses
from tickerflow.plans import pipeline

DOC = '{"meta":{"symbol":"AB"},"timestamp":[1],"indicators":{"quote":[{"close":[1.0],"high":[1.0],"low":[1.0],"open":[1.0],"volume":[1]}]}}'
# The last one is no JSON, but closes and reopens an array around itself.
RESTS = [" xyz", DOC, "}", "]}", ',{"a":1}', '],"v":[1', " <html>", ']],"v":[[2']
REPEATED = DOC.replace('"timestamp":[1]', '"timestamp":[9],"timestamp":[1],"x":{"a":1,"a":2}')


def test_documents_with_more_text_behind_them_are_malformed(spark):
    df = spark.createDataFrame([(DOC, None), (f" {DOC}\n", None), *((DOC + rest, "malformed") for rest in RESTS)], "payload string, expected string")
    for row in parse_documents(df).collect():
        assert row.reason == row.expected, row.payload


def test_responses_with_more_text_behind_them_are_malformed(spark):
    body = f'{{"chart":{{"result":[{DOC}],"error":null}}}}'
    rows = [(body, None), ("[1]", "no_result"), ('{"chart":7}', "no_result"), *((body + rest, "malformed") for rest in RESTS)]
    df = spark.createDataFrame(rows, "body string, expected string")
    for judge in (parse_responses, judge_responses):
        for row in judge(df).collect():
            assert row.reason == row.expected, row.body


def test_probes_and_normalisation_want_the_whole_text(spark):
    good = '{"finance":{"result":null}}'
    rows = [(good, True), *((good + rest, False) for rest in RESTS)]
    df = spark.createDataFrame(rows, "body string, whole boolean")
    for row in df.select("*", health_is_available(F.col("body")).alias("up"), normalize_json(F.col("body")).alias("doc")).collect():
        assert row.up == row.whole and (row.doc == good) == row.whole, row.body


def test_repeated_keys_are_valid_json(spark):
    bodies = [
        (f'{{"chart":{{"result":[{REPEATED}]}}}}', None),
        ('{"chart":{"result":null},"chart":{"result":null}}', "no_result"),
        ('{"chart":{"result":7,"a":1,"a":2}}', "no_result"),
        ('{"chart":7,"chart":8', "malformed"),
    ]
    df = spark.createDataFrame(bodies, "body string, expected string")
    for judge in (parse_responses, judge_responses):
        for row in judge(df).collect():
            assert row.reason == row.expected, row.body
    assert parse_documents(spark.createDataFrame([(REPEATED,)], "payload string")).first().reason is None

    texts = [('{"a":1,\r\n"a":"ü\\n"}', True), ('"x"', True), ("null", True), (' [1,{"b":1,"b":[]}] ', True), ('{"a":1,"a":2}]],"v":[[2', False), ("", False), (None, False)]
    for row in spark.createDataFrame(texts, "t string, ok boolean").select("*", normalize_json(F.col("t")).alias("doc")).collect():
        assert (row.doc is not None) == row.ok, row.t
        if row.ok:
            assert "\n" not in row.doc and json.loads(row.doc, object_pairs_hook=list) == json.loads(row.t, object_pairs_hook=list)

    probes = [
        ('{"finance":{"result":null},"a":1,"a":2}', True),
        ('{"finance":{"result":1,"result":null}}', True),
        ('{"finance":{"result":{"a":1,"a":2}}}', False),
        ('{"finance":"{\\"result\\":null}"}', False),
        ('[{"finance":{"result":null}}]', False),
        ('{"finance":{}}', False),
    ]
    for row in spark.createDataFrame(probes, "b string, up boolean").select("*", health_is_available(F.col("b")).alias("found")).collect():
        assert row.found == row.up, row.b


def test_timestamps_out_of_range_have_no_date(spark):
    df = spark.createDataFrame([(0,), (-1,), (1_700_000_000_000_000,), (2**63 - 1,), (-(2**63),), (None,)], "s long")
    got = df.select(dates.epoch_to_utc_date(F.col("s")).alias("u"), dates.epoch_to_local_date(F.col("s"), "UTC").alias("z")).collect()
    expected = [dt.date(1970, 1, 1), dt.date(1969, 12, 31), None, None, None, None]
    assert [r.u for r in got] == expected and [r.z for r in got] == expected


def test_folder_names_that_are_no_text_are_decoded_all_the_same(spark):
    df = spark.createDataFrame([("formatted/symbol=%FF/",), ("formatted/symbol=%5EAB/",)], "f string")
    assert [r[0] for r in df.select(paths.symbol_from_folder(F.col("f"))).collect()] == ["�", "^AB"]


def test_a_closed_gate_stops_the_run(spark):
    with pytest.raises(RuntimeError, match="not reported available"):
        pipeline.daily_run(spark, None, dt.date(2024, 1, 2), "never_written", None, gate=False)
