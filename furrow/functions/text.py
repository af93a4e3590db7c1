"""Column expressions for text cleanup shared by every loader.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.layouts import RECORD_TYPE_PATTERN

# White space as JavaScript's String.prototype.trim sees it: tab, LF, vertical tab,
# form feed, CR, space, the Unicode space and line/paragraph separators
# (U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) and the BOM.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# Longest numeric prefix accepted by the loader, as JavaScript's parseFloat reads it.
NUMERIC_PREFIX = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def strip_edges(col: Column) -> Column:
    """Trim white space, CR, Unicode spaces and the BOM at both ends."""
    return F.btrim(col, F.lit(EDGE_SPACE_CHARS))


def blank_to_null(col: Column) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(strip_edges(col), F.lit(""))


def is_blank(col: Column) -> Column:
    """True for NULL, empty and white-space-only text."""
    return F.coalesce(strip_edges(col) == F.lit(""), F.lit(True))


def drop_trailing_cr(col: Column) -> Column:
    return F.regexp_replace(col, r"\r\z", "")


def numeric_prefix(col: Column) -> Column:
    """The longest numeric prefix of trimmed text, NULL when there is none."""
    return F.nullif(F.regexp_extract(col, NUMERIC_PREFIX, 0), F.lit(""))


def record_type_of(name: Column) -> Column:
    """First 'A' + five digits in a file name (case-sensitive), NULL if none."""
    return F.nullif(F.regexp_extract(name, RECORD_TYPE_PATTERN, 0), F.lit(""))


def record_name_of(name: Column) -> Column:
    """The underscore-delimited token right after the record type."""
    return F.nullif(F.regexp_extract(name, RECORD_TYPE_PATTERN + r"_([^_]*)", 1), F.lit(""))


def base_name(path: Column) -> Column:
    """Text after the last '/' or '\\' of a path."""
    return F.regexp_extract(path, r"([^/\\]*)\z", 1)


def encode_uri_component(col: Column) -> Column:
    """Percent-encode as JavaScript's encodeURIComponent.

    Spark's url_encode follows form encoding: it writes a space as '+' and escapes
    ! ' ( ) ~, which encodeURIComponent keeps. A literal '+' is already %2B there,
    so the corrections below are unambiguous.
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    for escaped, kept in (("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        enc = F.replace(enc, F.lit(escaped), F.lit(kept))
    return enc


def join_url(base: Column, name: Column) -> Column:
    """base + '/' (unless base ends with one) + encoded name."""
    sep = F.when(F.endswith(base, F.lit("/")), F.lit("")).otherwise(F.lit("/"))
    return F.concat(base, sep, encode_uri_component(name))
