"""JSON checks and normalisation of documents.

Spark's JSON readers stop behind the first value of a text and ignore what follows.
Texts are therefore read inside an array of arrays, followed by a mark that no text
can foresee.  Text that closes the arrays early loses the mark; text that holds more
than one value, or reopens an array, adds elements.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.schemas import JSON_OPTIONS

_MARK = f"mark_{uuid.uuid4().hex}"


def _read_alone(text: Column, kind: str, mark: str, is_mark: Callable[[Column], Column]) -> Column:
    wrapped = F.concat(F.lit('{"v":[['), text, F.lit(f"],[{mark}]]}}"))
    whole = F.from_json(wrapped, f"v array<array<{kind}>>, _corrupt_record string", JSON_OPTIONS)

    def value(w: Column) -> Column:
        first, last = F.get(w["v"], F.lit(0)), F.get(F.get(w["v"], F.lit(1)), F.lit(0))
        alone = w["_corrupt_record"].isNull() & (F.size(w["v"]) == 2) & (F.size(first) == 1) & is_mark(last)
        return F.when(alone, F.get(first, F.lit(0)))

    return F.get(F.transform(F.array(whole), value), F.lit(0))


def read_object(text: Column, ddl: str) -> Column:
    """``text`` read with the schema ``ddl``; NULL if it breaks the schema or isn't one JSON value."""
    found = _read_alone(text, f"struct<{ddl}, {_MARK} int>", f'{{"{_MARK}":1}}', lambda m: m[_MARK] == 1)
    # Dropping a field names its struct several times, and each would be another parse; an array's element is named instead.
    return F.get(F.transform(F.array(found), lambda doc: doc.dropFields(_MARK)), F.lit(0))


def is_json(text: Column) -> Column:
    """Whether all of ``text`` is one JSON value, of any type; keys may repeat.  False for NULL."""
    # Inside an array of its own, no value is mistaken for a string or for NULL.
    array = _read_alone(F.concat(F.lit("["), text, F.lit("]")), "string", f'"{_MARK}"', lambda m: m == _MARK)
    return F.coalesce(F.json_array_length(array) == 1, F.lit(False))


def health_is_available(body: Column) -> Column:
    """True when ``finance.result`` is present and holds JSON null.

    A missing key, a non-null result, an empty or null body and text that is not
    JSON all give false, never an error or NULL.  ``result`` is read as a variant
    because only that tells a JSON null from a missing key.  Of repeated keys the
    last counts.
    """
    doc = read_object(body, "finance struct<result: variant>")
    return F.coalesce(F.is_variant_null(doc["finance"]["result"]), F.lit(False))


def normalize_json(text: Column) -> Column:
    """The same JSON value written on one line, NULL when the text is not JSON.

    Numbers keep their exact decimal value, unknown fields stay, and non-ASCII
    characters are written as themselves rather than as escapes.  Objects that repeat
    a key can't be rewritten without losing one; such a text keeps its own wording,
    its line breaks (which JSON has only between values) turned into spaces.
    """
    rewritten = F.coalesce(F.to_json(F.try_parse_json(text)), F.translate(text, "\r\n", "  "))
    return F.when(is_json(text), rewritten)
