"""Scalar column functions.

Everything here builds a ``Column`` from Spark built-ins, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def null_default(x: Column | str, fallback, data_type: DataType | str) -> Column:
    """First non-null of ``x`` and ``fallback``, typed as ``x``.

    The fallback is cast to the type of ``x`` first, so a smallint stays a
    smallint and a boolean is never compared with an integer.
    """
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(_col(x), fb.cast(data_type))


def first_non_null_flag(*flags: Column | str) -> Column:
    """The first flag that is not null, in the given order; false when all are null."""
    return F.coalesce(*[_col(f) for f in flags], F.lit(False))


def any_flag(*flags: Column | str) -> Column:
    """True when any flag is true; nulls count as false."""
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(_col(f), F.lit(False))
    return out


def version_to_bytes(v: Column | str) -> Column:
    """A 64-bit version as 8 big-endian bytes (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(_col(v)), 16, "0"))


def bytes_to_version(b: Column | str) -> Column:
    """8 big-endian bytes read as a signed 64-bit integer; null unless exactly 8 bytes."""
    b = _col(b)
    return F.when(F.length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))


def version_hex(v: Column | str) -> Column:
    """A version as 16 upper-case hexadecimal digits of its 8-byte form (2047 -> 00000000000007FF)."""
    return F.lpad(F.hex(_col(v)), 16, "0")


def bucket_of(x: Column | str, n: int) -> Column:
    """``abs(x) % n`` computed in 64 bits, so the smallest int does not overflow."""
    return F.abs(_col(x).cast("long")) % F.lit(n)


def filler_text(s: str, times: int, width: int) -> Column:
    """``s`` repeated ``times`` times and right-padded with spaces to ``width`` characters."""
    return F.rpad(F.repeat(F.lit(s), times), width, " ")


def quote_name(name: Column | str) -> Column:
    """Wrap an identifier in square brackets, doubling any ']' inside (a]b -> [a]]b]); null stays null."""
    return F.concat(F.lit("["), F.replace(_col(name), F.lit("]"), F.lit("]]")), F.lit("]"))


def qualified_name(*parts: Column | str) -> Column:
    """Dot-joined quoted identifiers; null when any part is null."""
    quoted = [quote_name(p) for p in parts]
    pieces: list[Column] = []
    for i, q in enumerate(quoted):
        if i:
            pieces.append(F.lit("."))
        pieces.append(q)
    return F.concat(*pieces)


_REGEX_SPECIALS = set("\\^$.|?*+()[]{}")


def regex_literal(text: str) -> str:
    """``text`` with regex metacharacters escaped, for Java and RE2 patterns alike."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in text)


def _replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def marked_block_text(start: str, end: str, body_lines: Sequence[str]) -> str:
    """The text that replaces one marked span: markers kept, body indented.

    Body lines get eight spaces and are joined by CR LF; a line feed follows
    the start marker, and a line feed plus four spaces precede the end marker.
    """
    body = "\r\n".join("        " + line for line in body_lines)
    return f"{start}\n{body}\n    {end}"


def replace_marked_block(text: Column | str, start: str, end: str,
                         body_lines: Sequence[str]) -> Column:
    """Replace every span from ``start`` to the nearest following ``end``.

    Markers match case-blind, spans are taken left to right without overlap,
    and text outside them is kept as it is. Text lacking either marker is
    unchanged. Applying it twice gives the same text as applying it once.
    """
    pattern = "(?is)" + regex_literal(start) + ".*?" + regex_literal(end)
    replacement = _replacement_literal(marked_block_text(start, end, body_lines))
    return F.regexp_replace(_col(text), F.lit(pattern), F.lit(replacement))
