"""Personal data in texts: fixed patterns, and identifiers found by their context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import free_name, read, saved, with_facts

# A match may only start where a run of its first characters starts, or behind the
# last match; runs are taken whole.  That finds the same matches as the plain
# pattern, in linear time.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "identifier"]
# Runs of 8 or more letters, digits, _ and - with a digit among them.
IDENTIFIER = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{8,}+"
CONTEXT = r"(?<!\S)(\S++\s++\S++)\s*+\z"
SPAN = "struct<start:int,kind:int,end:int>"
#: Matches handled at a time: appending one to an array copies the array.
CHUNK = 500


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column, use) -> Column:
    """``use`` applied to each run of ``CHUNK`` items, as an array."""
    n = F.ceil(F.size(items) / CHUNK).cast("int")
    chunk = lambda i: F.slice(items, i * CHUNK + 1, F.lit(CHUNK))
    return F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")), lambda i: _with(chunk(i), use))


def matches(text: Column, pattern: str) -> Column:
    """All matches, each with its place in code points and the two words just before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    item = "struct<start:int,end:int,value:string,context:string>"
    none = F.array().cast(f"array<{item}>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["between"])
        end = start + F.char_length(pair["found"])
        context = F.lower(F.regexp_extract(pair["between"], CONTEXT, 1))
        one = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.concat(done["items"], F.array(one)).alias("items"))

    def moved(done: Column, chunk: Column) -> Column:
        items = F.transform(chunk["items"], lambda m: F.struct((m["start"] + done["at"]).alias("start"), (m["end"] + done["at"]).alias("end"), m["value"], m["context"]))
        return F.struct((done["at"] + chunk["at"]).alias("at"), F.concat(done["items"], F.array(items)).alias("items"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    # Places are counted from the start of each chunk, then moved by the length of those before it.
    chunks = _with(pairs, lambda p: _chunks(p, lambda c: F.aggregate(c, F.struct(F.lit(0).alias("at"), none.alias("items")), add)))
    placed = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{item}>>").alias("items")), moved, lambda x: F.flatten(x["items"]))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_matches(text: Column) -> Column:
    """Valid matches of the fixed patterns, each with the number of its kind."""

    def of_kind(number: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"], m["value"], m["context"]))

    return F.concat(*(of_kind(number, kind) for number, kind in enumerate(PATTERNS)))


def personal_data(documents: DataFrame, rounds: int = 3, confidence: float = 0.6, least_seeds: int = 3) -> DataFrame:
    """Finds personal data in ``doc_id, text``.

    Returns one row per input row: ``doc_id, base, added``, two arrays of ``start,
    kind, end`` (code points, end exclusive; ``kind`` counts in ``KINDS``).  ``base``
    are emails, IP addresses, payment cards and phone numbers by fixed patterns; a
    null text is an empty one and has none.

    ``added`` are identifiers that no pattern describes.  The base matches are the
    seeds: the two words before a seed are a lexical pattern.  Patterns and the values
    that follow them form a graph.  In each round a pattern's score is the mean score
    of its values (seeds: 1), damped where it has few, and an unknown value's score is
    the mean of its patterns'.  Unknown values behind a pattern that scores
    ``confidence`` and has ``least_seeds`` seeds are discovered: they are seeds from the
    next round on, and each of their occurrences is added, whatever is before it.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), base_matches(text).alias("base"), matches(text, IDENTIFIER).alias("other"))
    found = saved(found, "personal").withColumn("other", F.when(F.size("base") > 0, _outside(F.col("other"), F.col("base"))).otherwise(F.col("other")))

    context = F.col("m.context").alias("pattern")
    seeds = found.select("row", F.explode("base").alias("m")).select(context, F.col("m.value").alias("value"), F.lit(True).alias("seed"))
    others = found.select("row", F.explode("other").alias("m")).select("row", "m.start", "m.end", context, F.col("m.value").alias("value"))
    graph = seeds.where("pattern != ''").unionByName(others.where("pattern != ''").select("pattern", "value", F.lit(False).alias("seed"))).distinct()
    graph = saved(graph.withColumn("known", F.col("seed")).withColumn("score", F.col("seed").cast("double")), "patterns")
    for _ in range(rounds):
        patterns = graph.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.sum(F.col("known").cast("int")).alias("seeds"))
        trusted = (F.col("trust") >= confidence) & (F.col("seeds") >= least_seeds)
        values = graph.where("NOT seed").join(patterns, "pattern").groupBy("value").agg(F.avg("trust").alias("new"), F.max(trusted).alias("found"))
        scored = graph.where("NOT seed").join(values, "value").withColumn("known", F.col("known") | F.col("found"))
        scored = scored.withColumn("score", F.when(F.col("known"), 1.0).otherwise(F.col("new"))).drop("new", "found")
        graph = saved(graph.where("seed").unionByName(scored), "patterns")
    discovered = graph.where("known AND NOT seed").select("value").distinct()
    added = others.join(discovered, "value").groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(PATTERNS)).alias("kind"), "end")).alias("added"))
    base = F.transform("base", lambda m: F.struct(m["start"], m["kind"], m["end"])).cast(f"array<{SPAN}>")
    return found.join(added, "row", "left").select("doc_id", base.alias("base"), F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added"))


def _outside(items: Column, spans: Column) -> Column:
    """The items, which are in order, that overlap none of the spans; each chunk looks at the spans near it only."""
    overlap = lambda s, start, end: (s["start"] < end) & (start < s["end"])

    def of_chunk(chunk: Column) -> Column:
        near = F.filter(spans, lambda s: overlap(s, chunk[0]["start"], F.element_at(chunk, -1)["end"]))
        return _with(near, lambda n: F.filter(chunk, lambda m: ~F.exists(n, lambda s: overlap(s, m["start"], m["end"]))))

    return F.flatten(_chunks(items, of_chunk))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return F.array_join(text, ",")


def masked(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with all spans of ``personal_data`` replaced by their kind, as in ``[email]``."""
    name = free_name(documents, "personal_spans")
    facts = spans.select("doc_id", F.explode(F.concat("base", "added")).alias("s")).groupBy("doc_id").agg(F.array_sort(F.collect_set("s")).alias(name))
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def put_chunk(done: Column, chunk: Column) -> Column:
        at = done["at"]
        end = F.greatest(at, F.array_max(F.transform(chunk, lambda s: s["end"])))

        def put(block: Column):
            def one(now: Column, s: Column) -> Column:
                more = F.array(F.substring(block, now["at"] - at + 1, s["start"] - now["at"]), names[s["kind"]])
                new = F.struct(s["end"].alias("at"), F.concat(now["parts"], more).alias("parts"))
                return F.when(s["start"] >= now["at"], new).otherwise(F.struct(F.greatest(now["at"], s["end"]).alias("at"), now["parts"].alias("parts")))

            return one

        filled = _with(F.substring("text", at + 1, end - at), lambda block: F.aggregate(chunk, F.struct(at.alias("at"), strings.alias("parts")), put(block)))
        return _with(filled, lambda x: F.struct(x["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(x["parts"], ""))).alias("parts")))

    strings = F.array().cast("array<string>")
    begin = F.struct(F.lit(0).alias("at"), strings.alias("parts"))
    rest = lambda x: F.substring("text", x["at"] + 1, F.char_length("text"))
    result = F.aggregate(_chunks(F.col(name), lambda c: c), begin, put_chunk, lambda x: F.concat(F.array_join(x["parts"], ""), rest(x)))
    marked = with_facts(documents, saved(facts, "personal-spans"))
    return marked.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(result)).drop(name)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in all ``documents``."""
    found = personal_data(read(spark, tables, "documents"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))
