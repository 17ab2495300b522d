"""Jobs whose output is JSON text, compared by parsed value with Python's JSON reader."""

from __future__ import annotations

import json

import duckdb

from tickerflow.jobs import loads, reports


def _rows(tables, sql):
    con = duckdb.connect()
    return con.execute(sql.format(t=tables)).fetchall()


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_payload_json_roundtrip(spark, sf001):
    got = {r.payload_id: r.doc for r in reports.payload_json_roundtrip(spark, sf001).collect()}
    src = dict(_rows(sf001, "SELECT payload_id, payload FROM '{t}/landed_payloads.parquet'"))
    want = {k: json.loads(v) for k, v in src.items() if _loads(v) is not None}
    assert set(got) == set(want)
    for k, doc in got.items():
        assert "\n" not in doc
        assert json.loads(doc) == want[k]
        assert "\\u" not in doc or "\\u" in src[k]


def test_unwrap_chart_result(spark, sf001):
    got = {r.response_id: r.payload for r in reports.unwrap_chart_result(spark, sf001).collect()}
    src = dict(_rows(sf001, "SELECT DISTINCT response_id, body FROM '{t}/chart_responses.parquet'"))
    assert set(got) == set(src)
    for k, body in src.items():
        env = _loads(body)
        result = env.get("chart", {}).get("result") if isinstance(env, dict) and isinstance(env.get("chart"), dict) else None
        want = result[0] if isinstance(result, list) and result else None
        assert (json.loads(got[k]) if got[k] is not None else None) == want, k


def test_read_raw_json_types_and_flags(spark, sf001):
    rows = {r.payload_id: r for r in reports.read_raw_json(spark, sf001).collect()}
    rejected = {r.payload_id: r.reason for r in reports.reject_bad_documents(spark, sf001).collect()}
    src = dict(_rows(sf001, "SELECT payload_id, payload FROM '{t}/landed_payloads.parquet'"))
    assert set(rows) == set(src)
    for k, r in rows.items():
        assert r.corrupt == (rejected.get(k) == "malformed")
        if not r.corrupt:
            doc = json.loads(src[k])
            assert r.timestamp == doc.get("timestamp")
            quotes = (doc.get("indicators") or {}).get("quote")
            if quotes is not None and r.quote is not None:
                assert len(r.quote) == len(quotes)


def test_land_raw_json_keeps_newest_documents(spark, sf001):
    stored = {r.symbol: (r.object_key, r.document) for r in loads.land_raw_json(spark, sf001).collect()}
    extracted = {r.response_id: r.symbol for r in reports.extract_symbol(spark, sf001).collect()}
    rejected = {r.response_id for r in reports.reject_bad_payloads(spark, sf001).collect()}
    src = _rows(sf001, "SELECT DISTINCT response_id, run_date, fetched_at, body FROM '{t}/chart_responses.parquet'")
    newest = {}
    for rid, run_date, fetched_at, body in src:
        if rid in rejected:
            continue
        sym = extracted[rid]
        key = (run_date, fetched_at, rid)
        if sym not in newest or key > newest[sym][0]:
            newest[sym] = (key, json.loads(body)["chart"]["result"][0])
    assert set(stored) == set(newest)
    for sym, (key, doc) in stored.items():
        assert key.startswith("raw/symbol=") and key.endswith("/prices.json")
        assert "\n" not in doc
        assert json.loads(doc) == newest[sym][1]
