"""File stores, the warehouse table, fetching and the streams, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from pathlib import Path

from tickerflow.schemas import WAREHOUSE_SCHEMA
from tickerflow.sinks import files, warehouse
from tickerflow.sources import formatted_csv, raw_store
from tickerflow.sources.fetch import fetch_charts

D = dt.date(2024, 1, 2)


def _bars(spark, rows):
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMA)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tickerflow-test-")


def test_land_raw_replaces_only_written_symbols(spark):
    root = _fresh() + "/raw"
    docs = spark.createDataFrame([("A", '{"v":1}'), ("^B=", '{"v":2}'), ("0700", '{"v":3}'), ("", '{"v":4}')], "symbol string, document string")
    files.land_raw(docs, root)
    files.land_raw(spark.createDataFrame([("A", '{"v":9}')], "symbol string, document string"), root)
    got = {r.symbol: r.document for r in raw_store.read_raw(spark, root).collect()}
    assert got == {"A": '{"v":9}', "^B=": '{"v":2}', "0700": '{"v":3}', "": '{"v":4}'}
    assert "symbol=%5EB%3D" in os.listdir(root)


def test_write_formatted_round_trip_and_emptied_symbols(spark):
    root = _fresh() + "/formatted"
    first = _bars(spark, [("A", 1, 1.5, 2.0, 1.0, 1.25, 10, D), ("B", 2, None, None, None, None, None, None), ("C", 3, 0.1, 0.2, 0.05, 0.15, 3000000000, D), ("", 4, 4.0, 4.0, 4.0, 4.0, 4, D)])
    files.write_formatted(first, root)
    second = _bars(spark, [("A", 5, 44.599998474121094, 1e-7, 1e7, 2.0, 1, D)])
    files.write_formatted(second, root, emptied=spark.createDataFrame([("B",)], "symbol string"))
    got = sorted(tuple(r) for r in formatted_csv.read_store(spark, root).collect())
    assert got == [("", 4, 4.0, 4.0, 4.0, 4.0, 4, D), ("A", 5, 44.599998474121094, 1e-7, 1e7, 2.0, 1, D), ("C", 3, 0.1, 0.2, 0.05, 0.15, 3000000000, D)]
    for name in os.listdir(f"{root}/symbol=B"):
        if name.endswith(".csv"):
            with open(f"{root}/symbol=B/{name}") as fh:
                assert fh.read().strip() in ("", "timestamp,close,high,low,open,volume,date")


def test_emptied_symbols_lose_their_old_bars_whatever_their_name(spark):
    root = _fresh() + "/formatted"
    names = ["A}", "^B{", "C D", "E%", "kept"]
    files.write_formatted(_bars(spark, [(n, 1, 1.0, 1.0, 1.0, 1.0, 1, D) for n in names]), root)
    before = sorted(os.listdir(root))
    files.write_formatted(_bars(spark, []), root, emptied=spark.createDataFrame([(n,) for n in names[:4] * 2], "symbol string"))
    assert sorted(n for n in os.listdir(root) if n.startswith("symbol=")) == [n for n in before if n.startswith("symbol=")]
    assert [r.symbol for r in formatted_csv.read_store(spark, root).collect()] == ["kept"]


def test_responses_are_handed_on_before_all_are_fetched(spark, monkeypatch):
    sent = _fresh() + "/sent"

    # A fake provider, made up for the test: it writes down each request.
    def transport(url, headers, timeout):
        with open(sent, "a") as fh:
            fh.write("x")
        return 200, url, None

    requests = spark.range(0, 120, 1, 1).selectExpr("string(id) symbol", "string(id) url", "cast(NULL AS array<struct<name string, value string>>) headers")
    with monkeypatch.context() as m:
        m.setattr(type(requests), "mapInPandas", lambda self, run, schema: run(iter([self.toPandas()])))
        chunks = fetch_charts(requests, transport=transport)
        assert len(next(chunks)) == os.path.getsize(sent) == 50
        assert [len(c) for c in chunks] == [50, 20]


def test_listing_a_real_store_matches_its_folders(spark):
    root = _fresh() + "/area"
    files.write_formatted(_bars(spark, [("^X", 1, 1.0, 1.0, 1.0, 1.0, 1, D)]), f"{root}/formatted")
    listing = formatted_csv.list_store(spark, root)
    summary = formatted_csv.summarize_folders(listing).collect()
    assert [(r.symbol, r.layout) for r in summary] == [("^X", "partitioned")]
    assert summary[0].csv_files >= 1


def test_csv_parts_refuse_whole_files(spark):
    # Made-up file contents: one clean file with CRLF ends, one with a bad volume, one with a CR too many.
    good = "timestamp,close,high,low,open,volume,date\r\n1,1.5,2,1,1.25,10,2024-01-02\r\n,2.5,,,,,\r\n\r\n"
    bad = "header\n1,1,1,1,1,2.5,2024-01-02\n2,1,1,1,1,1,2024-01-02\n"
    rows = [(1, "formatted/symbol=%5EA/part-1.csv", good), (2, "B/formatted_prices/part-2.csv", bad), (3, "x/y.csv", good), (4, "C/formatted_prices/a.csv", good[:-6] + "\r\r\n")]
    df = spark.createDataFrame(rows, "file_id bigint, path string, content string")
    parsed, refused = formatted_csv.parse_parts(df)
    assert sorted(tuple(r) for r in parsed.collect()) == [
        (1, 2, "^A", 1, 1.5, 2.0, 1.0, 1.25, 10, D),
        (1, 3, "^A", None, 2.5, None, None, None, None, None),
    ]
    assert sorted((r.file_id, r.symbol, r.first_bad_line) for r in refused.collect()) == [(2, "B", 2), (4, "C", 3)]


def test_warehouse_create_twice(spark):
    root = _fresh()
    name = f"t_{uuid.uuid4().hex[:8]}.stock_market"
    warehouse.ensure_table(spark, name, f"{root}/v-0")
    assert warehouse.read_table(spark, name).count() == 0
    assert warehouse.read_table(spark, name).schema == WAREHOUSE_SCHEMA
    old = _bars(spark, [("A", 1, 1.0, 1.0, 1.0, 1.0, 1, D), ("A", 1, 1.0, 1.0, 1.0, 1.0, 1, D), ("B", None, None, None, None, None, None, None), ("C", 2, 2.0, 2.0, 2.0, 2.0, 2, D)])
    warehouse.replace_all(spark, name, old, f"{root}/versions")
    warehouse.ensure_table(spark, name, f"{root}/v-0")
    assert warehouse.read_table(spark, name).count() == 4


def _files(root: str, symbol: str) -> dict[str, int]:
    return {f.name: f.stat().st_mtime_ns for f in Path(root, f"folder=_{symbol}").iterdir()}


def test_refresh_replaces_only_the_given_symbols(spark):
    root, bar = _fresh(), (1, 1.0, 1.0, 1.0, 1.0, 1, D)
    name = f"t_{uuid.uuid4().hex[:8]}.stock_market"
    warehouse.ensure_symbol_table(spark, name, root)
    assert warehouse.read_table(spark, name).schema == WAREHOUSE_SCHEMA
    # Made-up symbols, some with characters that folder names or SQL texts escape.
    odd = ["", "C}", "O'N\\", "^X=F%"]
    warehouse.replace_symbols(spark, name, _bars(spark, [(s, *bar) for s in ["A", "A", "B", *odd]]))
    untouched = _files(root, "A")
    new = _bars(spark, [("B", 9, 9.0, 9.0, 9.0, 9.0, 9, D), ("", 8, 8.0, 8.0, 8.0, 8.0, 8, D)])
    warehouse.replace_symbols(spark, name, new, spark.createDataFrame([(s,) for s in ["B", "absent", *odd]], "symbol string"))
    got = sorted((r.symbol, r.timestamp) for r in warehouse.read_table(spark, name).collect())
    assert got == [("", 8), ("A", 1), ("A", 1), ("B", 9)]
    assert _files(root, "A") == untouched
    warehouse.replace_symbols(spark, name, _bars(spark, [("C}", *bar)]))  # its old file is not read again
    assert warehouse.read_table(spark, name).where("symbol = 'C}'").count() == 1


def test_many_symbols_share_few_folders(spark):
    root, name = _fresh(), f"t_{uuid.uuid4().hex[:8]}.stock_market"
    warehouse.ensure_symbol_table(spark, name, root, folders=3)
    old = spark.range(40).selectExpr("concat('S', id) symbol", "id timestamp", "1D close", "1D high", "1D low", "1D open", "1L volume", "DATE'2024-01-02' date")
    warehouse.replace_symbols(spark, name, old)
    assert len(list(Path(root).glob("folder=*"))) == 3
    new = old.where("symbol = 'S7'").selectExpr("symbol", "700L timestamp", "close", "high", "low", "open", "volume", "date")
    warehouse.replace_symbols(spark, name, new, spark.createDataFrame([("S7",), ("absent",), ("S8",)], "symbol string"))
    expected = sorted([i for i in range(40) if i not in (7, 8)] + [700])
    assert sorted(r.timestamp for r in warehouse.read_table(spark, name).collect()) == expected
    one = spark.createDataFrame([("S9",)], "symbol string")
    before = set(Path(root).glob("folder=*/*.parquet"))
    warehouse.replace_symbols(spark, name, old.where("symbol = 'S9'"), one)
    after = set(Path(root).glob("folder=*/*.parquet"))
    assert len({f.parent for f in before - after}) == 1, "only the folder of S9 is written"
    warehouse.replace_symbols(spark, name, old.limit(0), old.select("symbol"))
    assert warehouse.read_table(spark, name).count() == 0


def test_fetch_keeps_status_body_and_error(spark):
    # A fake provider, made up for the test: one symbol answers, one is missing, one fails in transport.
    def transport(url, headers, timeout):
        assert headers == {"X-Key": "k"}
        if "/OK" in url:
            return 200, '{"chart":{"result":[]}}', None
        if "/GONE" in url:
            return 404, "not found", None
        return None, None, "TimeoutError: timed out"

    headers = [{"name": "X-Key", "value": "k"}]
    reqs = spark.createDataFrame(
        [(s, f"http://provider.invalid/{s}", headers) for s in ("OK", "GONE", "SLOW")],
        "symbol string, url string, headers array<struct<name:string,value:string>>",
    )
    got = {r.symbol: (r.status, r.body, r.error) for r in fetch_charts(reqs, transport=transport, partitions=2).collect()}
    assert got == {
        "OK": (200, '{"chart":{"result":[]}}', None),
        "GONE": (404, "not found", None),
        "SLOW": (None, None, "TimeoutError: timed out"),
    }


def _doc(symbol, ts, close):
    return '{"meta":{"symbol":"%s"},"timestamp":[%d],"indicators":{"quote":[{"close":[%s],"high":[1],"low":[1],"open":[1],"volume":[1]}]}}' % (symbol, ts, close)


def test_fetch_to_warehouse_end_to_end(spark):
    # A fake provider, made up for the test, serving one good chart and one cut-off body.
    good = _doc("AAA", 1704205800, 5.5)

    def transport(url, headers, timeout):
        if url.endswith("AAA"):
            return 200, '{"chart":{"result":[%s],"error":null}}' % good, None
        return 200, '{"chart":{"result":[{"meta":', None

    from tickerflow.plans import pipeline

    reqs = spark.createDataFrame(
        [("AAA", "http://provider.invalid/AAA", []), ("BBB", "http://provider.invalid/BBB", [])],
        "symbol string, url string, headers array<struct<name:string,value:string>>",
    )
    responses = pipeline.fetched_responses(fetch_charts(reqs, transport=transport), D)
    root = _fresh()
    name = f"t_{uuid.uuid4().hex[:8]}.stock_market"
    warehouse.ensure_table(spark, name, f"{root}/v-0")
    result = pipeline.daily_run(spark, responses, D, name, pipeline.Stores.under(root), gate=True)
    assert [(r.symbol, r.close) for r in warehouse.read_table(spark, name).collect()] == [("AAA", 5.5)]
    assert [(r.requested_symbol, r.reason) for r in result.rejects.collect()] == [("BBB", "malformed")]
    assert [r.symbol for r in raw_store.read_raw(spark, f"{root}/raw").collect()] == ["AAA"]
    assert [r.symbol for r in formatted_csv.read_store(spark, f"{root}/formatted").collect()] == ["AAA"]


def test_documents_stored_one_per_file_in_either_layout(spark):
    root = _fresh()
    # Made-up files: a legacy SYMBOL/prices.json, pretty-printed, and a partitioned one.
    os.makedirs(f"{root}/old/0700")
    with open(f"{root}/old/0700/prices.json", "w") as fh:
        fh.write('{\n  "meta": {"symbol": "0700"}\n}\n')
    os.makedirs(f"{root}/new/symbol=%5EIDX")
    with open(f"{root}/new/symbol=%5EIDX/prices.json", "w") as fh:
        fh.write('{"meta":{"symbol":"^IDX"}}\n')
    old = raw_store.read_documents(spark, f"{root}/old/*/prices.json").collect()
    new = raw_store.read_documents(spark, f"{root}/new/symbol=*/prices.json").collect()
    assert [(r.symbol, r.document.count("\n")) for r in old] == [("0700", 3)]
    assert [r.symbol for r in new] == ["^IDX"]
