"""Parsing and validation of chart responses and stored chart documents.

Each body is parsed once, by Spark's streaming JSON reader, against a declared
schema.  Type breaks anywhere in the document (a fractional or quoted volume, a
price written as a string, a truncated body) set the corrupt record column,
which becomes the ``malformed`` reason.  All checks are built-in column
expressions, so the whole step stays inside one narrow, code-generated stage
with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.json import is_json, read_object
from tickerflow.schemas import ENVELOPE_DDL, MEASURES, PAYLOAD_DDL, TYPED_ENVELOPE_DDL


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds ``columns`` through a one-row generator, so each is evaluated once per row.

    Catalyst pushes a filter below the projection that computes the columns it
    tests, copying the computing expressions into the filter without weighing
    their cost; for a JSON parse that means parsing every body again for each
    reference.  A filter cannot cross a generator on the generated columns, so
    the parse stays where it is, inside the same narrow stage.
    """
    fields = [col.alias(name) for name, col in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _envelope(body: Column) -> Column:
    return read_object(body, ENVELOPE_DDL)


def first_result(body: Column) -> Column:
    """The first element of ``chart.result`` as JSON text, whole.

    NULL when the body is NULL or not JSON, or ``chart.result`` is missing,
    NULL, not an array or empty.  Other elements are ignored.
    """
    return _first_of(_envelope(body))


def _first_of(env: Column) -> Column:
    return F.when(env["_corrupt_record"].isNull(), F.get(env["chart"]["result"], 0))


def envelope_reason(body: Column, env: Column | None = None) -> Column:
    """Reason an envelope cannot give a document, NULL when it can.

    ``malformed`` for a NULL body or text that is not JSON, ``no_result`` when
    ``chart.result`` is missing, NULL, not an array or empty.  ``env`` is the
    already parsed envelope, when the caller has it.
    """
    env = _envelope(body) if env is None else env
    corrupt = env.isNull()
    result = env["chart"]["result"]
    return (
        F.when(body.isNull(), F.lit("malformed"))
        # A corrupt envelope is either not JSON at all or JSON of another shape
        # (``chart`` or ``chart.result`` of the wrong type); only the rare
        # corrupt rows pay for the second, full validity check.
        .when(corrupt & ~is_json(body), F.lit("malformed"))
        .when(corrupt, F.lit("no_result"))
        .when(result.isNull() | (F.size(result) == 0), F.lit("no_result"))
    )


def parse_document(text: Column) -> Column:
    """Typed struct of a chart document (see ``PAYLOAD_DDL``)."""
    return read_object(text, PAYLOAD_DDL)


def json_string(value: Column) -> Column:
    """The text of a variant that holds a JSON string, NULL for any other."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def document_symbol(doc: Column) -> Column:
    """``meta.symbol`` exactly as written, NULL unless it is a JSON string."""
    return json_string(doc["meta"]["symbol"])


def document_meta(text: Column, fields: tuple[str, ...]) -> Column:
    """The named fields of a valid document's ``meta`` as a struct of texts, NULL where they aren't JSON strings."""
    ddl = ", ".join(f"{f}: variant" for f in fields)
    meta = F.from_json(text, f"meta struct<{ddl}>", {"mode": "PERMISSIVE"})["meta"]
    return F.struct(*[json_string(meta[f]).alias(f) for f in fields])


def _field_is_null(name: str):
    return lambda q: q[name].isNull()


def document_reason(text: Column, doc: Column, corrupt: Column | None = None) -> Column:
    """First reason a chart document cannot yield bars, NULL when it can.

    Precedence: ``malformed`` (not JSON, not an object, or a type break),
    ``no_symbol``, ``no_timestamp``, ``no_quote``, ``missing_measure`` (a
    measure that is missing or NULL in every quote block).  NULL elements never
    break a type.
    """
    sym = doc["meta"]["symbol"]
    sym_type = F.schema_of_variant(sym)
    quote = doc["indicators"]["quote"]
    corrupt = doc["_corrupt_record"].isNotNull() if corrupt is None else corrupt
    missing_measure = None
    for m in MEASURES:
        absent_everywhere = F.forall(quote, _field_is_null(m))
        missing_measure = absent_everywhere if missing_measure is None else (missing_measure | absent_everywhere)
    return (
        F.when(text.isNull() | doc.isNull() | corrupt, F.lit("malformed"))
        .when(sym.isNotNull() & ~sym_type.isin("STRING", "VOID"), F.lit("malformed"))
        .when(sym.isNull() | (sym_type == "VOID"), F.lit("no_symbol"))
        .when(doc["timestamp"].isNull(), F.lit("no_timestamp"))
        .when(quote.isNull() | (F.size(quote) == 0), F.lit("no_quote"))
        .when(missing_measure, F.lit("missing_measure"))
    )


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Adds ``payload`` and ``_env_reason``, why there is none, from one parse of each envelope."""
    env = computed_once(responses, _env=_envelope(F.col("body")))
    reason = envelope_reason(F.col("body"), F.col("_env"))
    return env.withColumn("payload", _first_of(F.col("_env"))).withColumn("_env_reason", reason).drop("_env")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``payload`` (first result, JSON text), ``doc`` (typed), ``symbol`` and ``reason``.

    ``reason`` is NULL for accepted responses.  The input columns are kept, so
    callers decide which to carry on; the body itself is usually dropped right
    after this step.  Envelope and document are each parsed once per row.
    """
    with_doc = computed_once(unwrap_responses(responses), doc=parse_document(F.col("payload")))
    return (
        with_doc.withColumn(
            "reason", F.coalesce(F.col("_env_reason"), document_reason(F.col("payload"), F.col("doc")))
        )
        .withColumn("symbol", document_symbol(F.col("doc")))
        .drop("_env_reason")
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Adds ``symbol`` and ``reason`` to chart responses, parsing each body once.

    The envelope is read with every result element typed as a document, so
    the first document is judged straight from the body without being copied
    out as text and parsed again.  Rows that this typed read flags (about one
    in twenty: bad JSON, a shape break anywhere in the envelope) are judged by
    the exact two-step path instead, so the result equals ``parse_responses``.
    """
    typed = computed_once(responses, _typed=read_object(F.col("body"), TYPED_ENVELOPE_DDL))
    clean = F.col("_typed").isNotNull() & F.col("_typed._corrupt_record").isNull()
    result = F.col("_typed.chart.result")
    first = F.get(result, 0)
    fast_reason = (
        F.when(F.col("body").isNull(), F.lit("malformed"))
        .when(result.isNull() | (F.size(result) == 0), F.lit("no_result"))
        .otherwise(document_reason(F.lit(""), first, corrupt=F.lit(False)))
    )
    # The exact path, evaluated only for flagged rows: envelope, then document,
    # each parsed once.
    flagged = ~clean
    with_env = computed_once(typed, _env=F.when(flagged, _envelope(F.col("body"))))
    with_doc = computed_once(
        with_env.withColumn("_payload", _first_of(F.col("_env"))),
        _doc=F.when(flagged, parse_document(F.col("_payload"))),
    )
    slow_reason = F.coalesce(
        envelope_reason(F.col("body"), F.col("_env")), document_reason(F.col("_payload"), F.col("_doc"))
    )
    judged = computed_once(
        with_doc,
        reason=F.when(clean, fast_reason).otherwise(slow_reason),
        symbol=F.when(clean, document_symbol(first)).otherwise(document_symbol(F.col("_doc"))),
    )
    return judged.drop("_typed", "_env", "_payload", "_doc")


def parse_documents(documents: DataFrame, text_col: str = "payload") -> DataFrame:
    """Adds ``doc`` (typed), ``symbol`` and ``reason`` to stored chart documents.

    A stored document is the chart payload itself, with no envelope.
    """
    with_doc = computed_once(documents, doc=parse_document(F.col(text_col)))
    return with_doc.withColumn("reason", document_reason(F.col(text_col), F.col("doc"))).withColumn(
        "symbol", document_symbol(F.col("doc"))
    )


def split_accepted(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits parsed rows into accepted rows and rejected rows with their reason."""
    return parsed.filter(F.col("reason").isNull()), parsed.filter(F.col("reason").isNotNull())
