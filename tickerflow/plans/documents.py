"""Stored chart documents: validation, typed scans, audits and formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.json import normalize_json
from tickerflow.functions.dates import epoch_to_local_date, epoch_to_utc_date
from tickerflow.operators.flatten import format_documents, zip_price_arrays
from tickerflow.operators.parse import computed_once, parse_documents
from tickerflow.schemas import BAR_COLUMNS, MEASURES, QUOTE_TYPE


def rejected_documents(landed: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Stored documents that cannot yield bars, each judged alone, with its first reason."""
    cols = ["payload_id", "run_date", "object_key", "reason"] + (["payload"] if keep_payload else [])
    parsed = parse_documents(landed.select("payload_id", "run_date", "object_key", "payload"))
    return parsed.filter(F.col("reason").isNotNull()).select(*cols)


def typed_documents(landed: DataFrame) -> DataFrame:
    """Each stored document typed by the declared chart schema, with a corrupt flag.

    Corrupt documents (not JSON, not an object, or a type break) keep their id
    with NULL fields.  Nothing is inferred: an empty array keeps its type.
    """
    parsed = parse_documents(landed.select("payload_id", "payload"))
    corrupt = F.coalesce(F.col("reason") == "malformed", F.lit(False))
    return parsed.select(
        "payload_id",
        F.when(~corrupt, F.col("symbol")).alias("symbol"),
        F.when(~corrupt, F.col("doc.timestamp")).alias("timestamp"),
        F.when(~corrupt, F.col("doc.indicators.quote")).cast(QUOTE_TYPE).alias("quote"),
        corrupt.alias("corrupt"),
    )


def normalized_documents(landed: DataFrame) -> DataFrame:
    """Each document that is JSON, rewritten on one line with every field kept."""
    out = computed_once(landed.select("payload_id", "payload"), doc=normalize_json(F.col("payload")))
    return out.filter(F.col("doc").isNotNull()).select("payload_id", "doc")


def quote_shapes(landed: DataFrame) -> DataFrame:
    """Lengths of the six parallel arrays of every quote block, and whether they line up.

    Covers documents that are not malformed and whose ``indicators.quote`` is
    an array.  A missing array has a NULL length; NULL elements count.
    """
    parsed = parse_documents(landed.select("payload_id", "payload"))
    usable = parsed.filter((F.col("reason").isNull()) | (F.col("reason") != "malformed"))
    usable = usable.filter(F.col("doc.indicators.quote").isNotNull())

    def length(c):
        return F.when(c.isNotNull(), F.size(c))

    blocks = usable.select(
        "payload_id",
        "symbol",
        length(F.col("doc.timestamp")).alias("n_timestamp"),
        F.posexplode(F.col("doc.indicators.quote")).alias("quote_index", "q"),
    )
    sizes = [length(F.col("q")[m]).alias(f"n_{m}") for m in MEASURES]
    out = blocks.select("payload_id", "quote_index", "symbol", "n_timestamp", *sizes)
    names = ["n_timestamp"] + [f"n_{m}" for m in MEASURES]
    all_set = F.lit(True)
    for n in names:
        all_set = all_set & F.col(n).isNotNull()
    same = F.lit(True)
    for n in names[1:]:
        same = same & (F.col(n) == F.col("n_timestamp"))
    return out.withColumn("aligned", F.coalesce(all_set & same, F.lit(False)))


def format_outcomes(landed: DataFrame, tz: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Everything one formatting pass learns about stored documents, in one table.

    One row per bar of each accepted document (``block`` and ``bar`` are its
    quote block and its position there; ``extra`` columns are carried along), one
    row per accepted document without bars (``bar`` NULL) and one row per
    rejected document (``reason`` set, ``payload`` kept for quarantine).  A
    single parse feeds all three, so a job that writes bars, quarantines
    rejects and empties folders reads the documents once; checkpoint the
    result when more than one of them is used.
    """
    parsed = parse_documents(landed.select("payload_id", "run_date", "object_key", "payload", *extra))
    keep = ("payload_id", "run_date", "object_key", "symbol", "reason", *extra)
    accepted = F.col("reason").isNull()
    blocks = parsed.select(
        *keep,
        F.when(~accepted, F.col("payload")).alias("payload"),
        F.col("doc.timestamp").alias("timestamp"),
        F.posexplode_outer(F.when(accepted, F.col("doc.indicators.quote"))).alias("block", "quote"),
    )
    q = F.col("quote")
    zipped = F.when(
        F.col("block").isNotNull(),
        zip_price_arrays(F.col("timestamp"), q["close"], q["high"], q["low"], q["open"], q["volume"]),
    )
    # A rejected document gives exactly one row (both generators are outer);
    # an accepted document without bars gives one row per empty quote block.
    rows = blocks.select(*keep, "payload", "block", F.posexplode_outer(zipped).alias("bar", "_b"))
    rows = rows.select(*keep, "payload", "block", "bar", *[F.col("_b")[c].alias(c) for c in BAR_COLUMNS[:-1]])
    date = epoch_to_utc_date(F.col("timestamp")) if tz is None else epoch_to_local_date(F.col("timestamp"), tz)
    return rows.withColumn("date", date)


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(bars, rejects, emptied)`` of a formatting outcome table.

    ``emptied`` lists accepted symbols that have no bar at all.
    """
    bars = outcomes.filter(F.col("reason").isNull() & F.col("bar").isNotNull()).select(
        "payload_id", "symbol", *BAR_COLUMNS
    )
    rejects = outcomes.filter(F.col("reason").isNotNull()).select(
        "payload_id", "run_date", "object_key", "reason", "payload"
    )
    emptied = (
        outcomes.filter(F.col("reason").isNull())
        .groupBy("symbol")
        .agg(F.max(F.col("bar").isNotNull()).alias("_has_bars"))
        .filter(~F.col("_has_bars"))
        .select("symbol")
    )
    return bars, rejects, emptied


def format_landed(landed: DataFrame, tz: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bars of every accepted stored document, and the rejected documents.

    Returns ``(bars, rejects)``.  Bars carry ``payload_id`` and ``symbol``;
    a document landed twice gives its rows twice.  The plan is narrow: scan,
    parse, two generators and a projection, with no exchange.
    """
    parsed = parse_documents(landed.select("payload_id", "run_date", "object_key", "payload"))
    accepted = parsed.filter(F.col("reason").isNull())
    rejects = parsed.filter(F.col("reason").isNotNull()).select("payload_id", "run_date", "object_key", "reason")
    bars = format_documents(accepted.select("payload_id", "symbol", "doc"), keep=("payload_id", "symbol"), tz=tz)
    return bars, rejects
