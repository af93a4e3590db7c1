"""Typing of ADM record lines: bind, trim, read numbers, validate.

The input is a table of physical lines with ``file_name``, ``archive_name``,
``line_number`` and ``line`` (one row per line of a record file or ZIP member).
Each step is a projection, so a whole load is one scan followed by one shuffle
(for last-wins deduplication); nothing here leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import (
    EDGE_SPACE_CHARS,
    NUMERIC_PREFIX,
    blank_to_null,
    drop_trailing_cr,
    is_blank,
    record_type_of,
    strip_edges,
)
from furrow.layouts import LAYOUTS, Field, Layout

LINE_COLUMNS = ("file_name", "archive_name", "line_number")

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def with_record_type(lines: DataFrame) -> DataFrame:
    """Add ``record_type`` read from the file (or member) name."""
    return lines.withColumn("record_type", record_type_of(F.col("file_name")))


def data_lines(lines: DataFrame, code: str | None = None) -> DataFrame:
    """Data lines: line 1 (the header) and blank lines removed.

    With ``code``, only files whose name carries that record type. The cheap
    ``contains`` test runs first and can be pushed to the Parquet scan; the exact
    first-match rule follows it. Lines that already carry ``record_type`` (staged
    lines) are filtered on that column instead.
    """
    out = lines
    if "record_type" not in lines.columns:
        if code is not None:
            out = out.filter(F.col("file_name").contains(code))
        out = with_record_type(out)
    if code is not None:
        # on staged lines this is a filter on the partition column: the scan is pruned
        out = out.filter(F.col("record_type") == F.lit(code))
    return out.filter((F.col("line_number") > 1) & ~is_blank(F.col("line")))


def split_fields(line: Column) -> Column:
    """Split on every pipe after removing one trailing CR; quotes are data."""
    return F.split(drop_trailing_cr(line), r"\|", -1)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields(F.col("line")))


# The white space at either end of each field of a line. The first test passes quickly over printable ASCII characters,
# and a run of white space is looked at once only.
_FIELD_EDGES = "(?=[^!-~])(?:(?<![^|])[{0}]++|(?<![{0}])[{0}]++(?![^|]))".format(EDGE_SPACE_CHARS)


def with_trimmed_fields(lines: DataFrame) -> DataFrame:
    """Like :func:`with_fields`, with every field trimmed: one pass over the line costs far less than a trim for each field."""
    return lines.withColumn("fields", F.split(F.regexp_replace("line", _FIELD_EDGES, ""), r"\|", -1))


def raw_field(lay_field: Field) -> Column:
    """The untrimmed text at the field's position; NULL when the row is short."""
    return F.get(F.col("fields"), F.lit(lay_field.position))


def clean_field(lay: Layout, fld: Field) -> Column:
    """Trimmed text; empty becomes NULL, except key columns that keep ''."""
    raw = raw_field(fld)
    if fld.name in lay.empty_string_keys:
        return F.coalesce(strip_edges(raw), F.lit(""))
    return blank_to_null(raw)


# Typing runs as a stack of narrow projections. Each step refers to the columns
# the previous step produced by name, so no cleaned text or numeric prefix is
# rebuilt inside the expressions that use it: the plan stays linear in the number
# of fields, and the optimizer never has to inline one field's work many times.
# Each step copies its row, so a text field stands there once: as its value, from the second step on.
#   _p<i>  its longest numeric prefix ('' when there is none), numeric fields only
#   _w<i>  the prefix as a wide decimal, year fields only

def _t(f: Field) -> str:
    """SQL text: the text of a field (NULL when the line is short)."""
    return f"get(fields, {f.position})"


def _p(f: Field) -> str:
    return f"_p{f.position}"


def _w(f: Field) -> str:
    return f"_w{f.position}"


# The typing layers are written as SQL expression text and applied with one
# ``selectExpr`` per layer: a layout of 84 fields would otherwise cost thousands
# of driver-to-JVM calls to assemble column objects, for the same expressions.

def _sql_text(value: str) -> str:
    """A SQL string literal; characters outside printable ASCII are written as \\uXXXX escapes."""
    out = []
    for ch in value:
        if ch in "\\'":
            out.append("\\" + ch)
        elif " " <= ch <= "~":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


_PREFIX = _sql_text(NUMERIC_PREFIX)


def number_sql(prefix: str, precision: int, scale: int) -> str:
    """SQL text: a numeric prefix as a decimal. A cast gives NULL for a zero with a large exponent, such as 0E40.

    An empty prefix is not cast: Spark would raise and catch an exception for each.
    """
    return (f"CASE WHEN `{prefix}` <> '' THEN coalesce(try_cast(`{prefix}` AS DECIMAL({precision},{scale})), "
            f"CASE WHEN `{prefix}` RLIKE '^[+-]?[.]?0[0.]*[eE]' THEN CAST(0 AS DECIMAL({precision},{scale})) END) END")


def _has_prefix_sql(f: Field) -> str:
    return f"coalesce(`{_p(f)}` <> '', false)"


def _whole_year_sql(f: Field) -> str:
    w = f"`{_w(f)}`"
    return f"({w} IS NOT NULL AND {w} = floor({w}) AND {w} BETWEEN {SMALLINT_MIN} AND {SMALLINT_MAX})"


def _value_sql(lay: Layout, f: Field) -> str:
    if f.kind == "str":
        if f.name in lay.empty_string_keys:
            return f"coalesce({_t(f)}, '')"
        return f"nullif({_t(f)}, '')"
    if f.kind == "short":
        return f"CASE WHEN {_whole_year_sql(f)} THEN CAST(`{_w(f)}` AS SMALLINT) END"
    return number_sql(_p(f), f.precision, f.scale)


def _reasons_sql(lay: Layout, f: Field) -> list[str]:
    """The reasons (NULL when fine) a field rejects its row, in rule order."""
    out: list[str] = []
    if f.kind == "str":
        if f.not_null and f.name not in lay.empty_string_keys:
            out.append(f"CASE WHEN `{f.name}` IS NULL THEN 'not_null:{f.name}' END")
        out.append(f"CASE WHEN length(`{f.name}`) > {f.length} THEN 'length:{f.name}' END")
        return out
    if f.not_null:
        out.append(f"CASE WHEN NOT {_has_prefix_sql(f)} THEN 'not_null:{f.name}' END")
    if f.kind == "short":
        out.append(f"CASE WHEN {_has_prefix_sql(f)} AND `{f.name}` IS NULL THEN 'year:{f.name}' END")
    else:
        out.append(f"CASE WHEN {_has_prefix_sql(f)} AND `{f.name}` IS NULL THEN 'overflow:{f.name}' END")
    return out


def _typing_steps(base: DataFrame, lay: Layout, carry: list[str]) -> DataFrame:
    """Type the kept fields of ``base`` (which has trimmed ``fields``); keep ``carry`` columns.

    Output: ``carry``, the kept columns typed, ``reasons`` and ``valid``.
    """
    kept = lay.kept
    nums = [f for f in kept if f.numeric]
    years = [f for f in kept if f.kind == "short"]
    keep = [f"`{c}`" for c in carry]
    prefix = lambda f: f"regexp_extract({_t(f)}, {_PREFIX}, 0)"
    step = base.selectExpr(*keep, *[f"{_value_sql(lay, f)} AS `{f.name}`" for f in kept if not f.numeric], *[f"{prefix(f)} AS `{_p(f)}`" for f in nums],
                           *[f"try_cast(nullif({prefix(f)}, '') AS DECIMAL(38,18)) AS `{_w(f)}`" for f in years])
    step = step.selectExpr("*", *[f"{_value_sql(lay, f)} AS `{f.name}`" for f in nums])
    found = ", ".join(r for f in kept for r in _reasons_sql(lay, f))
    # Spark interprets array_compact and all that it is given, so only rows with a reason go there
    reasons = f"CASE WHEN coalesce({found}, NULL) IS NULL THEN CAST(array() AS ARRAY<STRING>) ELSE array_compact(array({found})) END"
    step = step.selectExpr(*keep, *[f"`{f.name}`" for f in kept], f"{reasons} AS reasons")
    return step.selectExpr("*", "size(reasons) = 0 AS valid")


def source_file_column() -> Column:
    """A ZIP member's rows name the archive; a stand-alone file names itself."""
    return F.coalesce(F.col("archive_name"), F.col("file_name"))


def typed_records(lines: DataFrame, lay: Layout, *, keep_lines: bool = False) -> DataFrame:
    """Data lines of one record type, typed per its layout, with rejection reasons.

    Columns: file_name, archive_name, line_number, source_file, the layout's kept
    columns in file order, ``reasons`` and ``valid``.
    """
    base = with_trimmed_fields(data_lines(lines, lay.code)).withColumn("source_file", source_file_column())
    carry = list(LINE_COLUMNS) + ["source_file"] + (["line"] if keep_lines else [])
    return _typing_steps(base, lay, carry)


def bind_raw(lines: DataFrame, lay: Layout, names: tuple[str, ...]) -> DataFrame:
    """Data lines with the named fields bound by position, untrimmed, as text."""
    base = with_fields(data_lines(lines, lay.code))
    picked = [raw_field(lay.field(n)).alias(n) for n in names]
    return base.select("file_name", "line_number", *picked, F.size("fields").alias("field_count"))


def bind_clean(lines: DataFrame, lay: Layout, names: tuple[str, ...]) -> DataFrame:
    """Data lines with the named fields bound, trimmed and blank-normalized."""
    base = with_fields(data_lines(lines, lay.code))
    picked = [clean_field(lay, lay.field(n)).alias(n) for n in names]
    return base.select("file_name", "archive_name", "line_number", source_file_column().alias("source_file"),
                       *picked)


def numeric_values(lines: DataFrame, lay: Layout, names: dict[str, str]) -> DataFrame:
    """Numeric fields read by their longest prefix, as decimal(38,18), before range checks."""
    base = with_fields(data_lines(lines, lay.code))
    fields = {src: lay.field(src) for src in names}
    step = base.select("file_name", "line_number",
                       *[F.regexp_extract(strip_edges(raw_field(f)), NUMERIC_PREFIX, 0).alias(_p(f)) for f in fields.values()])
    return step.select("file_name", "line_number",
                       *[F.expr(number_sql(_p(fields[src]), 38, 18)).alias(out) for src, out in names.items()])


def key_text(lay: Layout, values: dict[str, Column]) -> Column:
    """A canonical text form of a typed key; NULL parts compare equal."""
    return F.to_json(F.struct(*[values[k].alias(k) for k in lay.key]), {"ignoreNullFields": "false"})


def _json_of(names) -> str:
    """SQL text: the JSON form of the named columns, NULLs kept, so equal values give equal text."""
    fields = ", ".join(f"'{n}', `{n}`" for n in names)
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"


def layout_verdicts(lines: DataFrame, lay: Layout, *, with_dependents: bool = False) -> DataFrame:
    """Data lines of one record type reduced to their verdict and typed-key text."""
    base = with_trimmed_fields(data_lines(lines, lay.code))
    typed = _typing_steps(base, lay, ["file_name", "archive_name", "line_number"])
    cols = ["file_name", "archive_name", "line_number", f"'{lay.code}' AS record_type",
            f"'{lay.table}' AS target_table", f"{lay.phase} AS phase", "reasons", "valid",
            f"{_json_of(lay.key)} AS key_text"]
    if with_dependents:
        # two hashes that agree only if all dependent columns do; a hash passes over NULLs, so their places go in too
        values = ", ".join([f"`{c}`" for c in lay.dependents] + [f"isnull(`{c}`)" for c in lay.dependents] or ["0"])
        cols += [f"xxhash64({values}) AS dependents_a", f"xxhash64(1, {values}) AS dependents_b"]
    return typed.selectExpr(*cols)


def present_record_types(lines: DataFrame) -> set[str] | None:
    """Record types whose partition folders feed ``lines`` (staged lines only), else None.

    Read from the file listing Spark already holds for the scan; no data is read.
    """
    if "record_type" not in lines.columns:
        return None
    found = set(re.findall(r"record_type=(A\d{5})", "\n".join(lines.inputFiles())))
    return found or None


def line_verdicts(lines: DataFrame, *, with_dependents: bool = False) -> DataFrame:
    """Every data line of every registered type, typed by its own layout.

    Columns: file_name, archive_name, line_number, record_type, target_table,
    phase, reasons, valid, key_text (and dependents_a and dependents_b). The union keeps each
    layout's typing in its own small generated code; one expression holding all
    25 layouts would exceed the JVM's method size limit and run interpreted.
    Each branch reads only files whose name carries its record type; on staged
    lines, branches are built only for the record types that are present.
    """
    present = present_record_types(lines)
    chosen = [lay for lay in LAYOUTS if present is None or lay.code in present]
    parts = [layout_verdicts(lines, lay, with_dependents=with_dependents) for lay in chosen]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
