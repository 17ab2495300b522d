"""Object keys and folder names of the raw and formatted stores.

Symbols are written into paths with the same escaping as partition folder
names: reserved characters become ``%`` and two upper-case hex digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable characters that are escaped in a path segment: " # % ' * / : = ? \ [ ] ^ { }
ESCAPED_PRINTABLE = "\"#%'*/:=?\\[]^{}"

# Control characters, which are escaped as well.
ESCAPED_CONTROL = "".join(chr(c) for c in range(0x20)) + "\x7f"


def escape_path_segment(value: Column) -> Column:
    """Escapes a symbol for use as a folder name, ``%`` first."""
    out = value
    for ch in sorted(ESCAPED_PRINTABLE + ESCAPED_CONTROL, key=lambda c: c != "%"):
        out = F.replace(out, F.lit(ch), F.lit(f"%{ord(ch):02X}"))
    return out


def unescape_path_segment(value: Column) -> Column:
    """Decodes ``%XX`` escapes; a ``%`` not followed by two hex digits stays.

    Decoding works on bytes and turns the result back into UTF-8 text once, so
    escaped multi-byte characters decode correctly as well.
    """
    parts = F.split(value, "%", -1)
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))

    def step(acc: Column, part: Column) -> Column:
        hex_head = part.rlike("^[0-9A-Fa-f]{2}")
        decoded = F.concat(F.unhex(F.substring(part, 1, 2)), F.encode(F.substring(part, 3, 1 << 30), "UTF-8"))
        kept = F.encode(F.concat(F.lit("%"), part), "UTF-8")
        return F.concat(acc, F.when(hex_head, decoded).otherwise(kept))

    joined = F.aggregate(rest, F.encode(F.element_at(parts, 1), "UTF-8"), step)
    return F.when(value.isNotNull(), F.make_valid_utf8(joined.cast("string")))


def raw_key(symbol: Column) -> Column:
    """Key of a symbol's stored chart document."""
    return F.concat(F.lit("raw/symbol="), escape_path_segment(symbol), F.lit("/prices.json"))


def formatted_folder(symbol: Column) -> Column:
    """Folder of a symbol's formatted CSV parts."""
    return F.concat(F.lit("formatted/symbol="), escape_path_segment(symbol), F.lit("/"))


def legacy_folder(symbol: Column) -> Column:
    """Folder of a symbol's formatted CSV parts in the older, unescaped layout."""
    return F.concat(symbol, F.lit("/formatted_prices/"))


def symbol_from_folder(folder: Column) -> Column:
    """Symbol from the second segment of a ``formatted/symbol=E/`` folder."""
    segment = F.split_part(folder, F.lit("/"), F.lit(2))
    return unescape_path_segment(F.regexp_replace(segment, "^symbol=", ""))
