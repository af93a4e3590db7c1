"""Document catalogs: special-provisions filings and curated handbooks.

Filings are identified by their path alone:
``.../special_provisions/<year>/<yyyyMMdd>/<plan>/<commodity>/<st>_<cty>_<plan>_<commodity>_<yyyyMMdd>.pdf``.
Only the latest filing per (year, state, county, plan, commodity) is kept. The
ranking uses path metadata only, so document bytes never enter that shuffle;
``row_number() = 1`` is planned with a group limit on both sides of the
exchange, so the policy with many filings sends one candidate per task.

Handbooks come from a curated manifest that is validated in order; any error
stops a whole ingest before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.text import base_name, strip_edges
from furrow.sources.manifests import HANDBOOK_REQUIRED

FILING_KEY = ("reinsurance_year", "state_code", "county_code", "insurance_plan_code", "commodity_code")

# The folder part of a filing path, anchored at the end of the path.
FILING_DIR = r"(?i)special_provisions/(\d{4})/(\d{8})/([^/]+)/([^/]+)/([^/]+\.pdf)\z"
# The file name: state, county, plan, commodity and filing date.
FILING_NAME = r"(?i)^(\d+)_(\d+)_(\d+)_(\d+)_(\d{8})\.pdf\z"

# Handbook files larger than this are refused (50 MiB).
HANDBOOK_MAX_BYTES = 52_428_800
HANDBOOK_FOLDER = "handbooks/"


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def parse_filing_paths(files: DataFrame, path: str = "path") -> DataFrame:
    """Year, state, county, plan, commodity and filing date of each path, with ``valid``.

    Either slash works. Plan, commodity and date must be textually equal in the
    folders and the file name, and the date must exist. Invalid paths keep NULL parts.
    """
    norm = F.translate(F.col(path), "\\", "/")
    step = files.select("*", *[_group(norm, FILING_DIR, i).alias(f"_d{i}") for i in range(1, 6)])
    step = step.select("*", *[_group(F.col("_d5"), FILING_NAME, i).alias(f"_f{i}") for i in range(1, 6)])
    date = F.try_to_date(F.col("_d2"), "yyyyMMdd")
    ok = ((F.col("_d1") != "") & (F.col("_f1") != "") & (F.col("_f3") == F.col("_d3"))
          & (F.col("_f4") == F.col("_d4")) & (F.col("_f5") == F.col("_d2")) & date.isNotNull())
    valid = F.coalesce(ok, F.lit(False))
    parts = {"reinsurance_year": F.col("_d1").cast("smallint"), "state_code": F.col("_f1"),
             "county_code": F.col("_f2"), "insurance_plan_code": F.col("_f3"), "commodity_code": F.col("_f4"),
             "filing_date": date}
    return step.select(*files.columns, valid.alias("valid"),
                       *[F.when(valid, e).alias(n) for n, e in parts.items()])


def filter_catalog(parsed: DataFrame, year: int | None) -> DataFrame:
    """Valid parsed filings of one reinsurance year (1900 to 2100), before any dedup."""
    if year is None:
        return parsed.filter(F.col("valid"))
    if not 1900 <= int(year) <= 2100:
        raise ValueError(f"year must be between 1900 and 2100, got {year}")
    return parsed.filter(F.col("valid") & (F.col("reinsurance_year") == F.lit(int(year))))


def latest_filings(parsed: DataFrame) -> DataFrame:
    """One row per five-part key: the greatest filing date, ties to the smallest path."""
    w = Window.partitionBy(*FILING_KEY).orderBy(F.col("filing_date").desc(), F.col("path").asc())
    return (parsed.filter(F.col("valid")).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1).drop("_r"))


def discovery_summary(parsed: DataFrame, year: int | None = None) -> DataFrame:
    """One row: files scanned, unparseable, outside the year, and distinct surviving keys."""
    in_year = F.lit(True) if year is None else (F.col("reinsurance_year") == F.lit(int(year)))
    return parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("scanned"),
        F.count_if(~F.col("valid")).cast("bigint").alias("unparseable"),
        F.count_if(F.col("valid") & ~in_year).cast("bigint").alias("outside_year"),
        F.count_distinct(F.when(F.col("valid") & in_year, F.struct(*FILING_KEY))).cast("bigint").alias("survivors"),
    )


def filings_by_year(survivors: DataFrame) -> DataFrame:
    """Surviving filings per reinsurance year, with a 1-based rank by year ascending.

    The grouped result has at most one row per year of 1900 to 2100, so the
    unpartitioned ranking window sees a bounded number of rows.
    """
    per_year = survivors.groupBy("reinsurance_year").agg(F.count(F.lit(1)).cast("bigint").alias("filings"))
    return per_year.select(F.row_number().over(Window.orderBy("reinsurance_year")).cast("int").alias("rank"),
                           "reinsurance_year", "filings")


def filing_natural_key(prefix: str = "") -> Column:
    return F.concat_ws("|", *[F.col(prefix + c).cast("string") for c in FILING_KEY])


def filing_storage_path() -> Column:
    """``<year>/<state>_<county>_<plan>_<commodity>.pdf``: one slot per key, without the date."""
    return F.format_string("%s/%s_%s_%s_%s.pdf", *[F.col(c) for c in FILING_KEY])


def handbook_storage_path() -> Column:
    return F.concat(F.lower(F.col("document_short")), F.lit("/"), F.col("document_version"), F.lit("/"),
                    F.col("filename"))


def filing_catalog_rows(survivors: DataFrame) -> DataFrame:
    """Catalog columns of surviving filings."""
    return survivors.select(*FILING_KEY, "filing_date", filing_storage_path().alias("storage_path"),
                            F.col("size_bytes").alias("file_size_bytes"),
                            base_name(F.col("path")).alias("source_filename"), "path")


def inventory_files(files: DataFrame, extension: str = ".pdf") -> DataFrame:
    """Files whose path ends with ``extension`` (any case): path, base name and size; empty files included."""
    return files.filter(F.endswith(F.lower(F.col("path")), F.lit(extension.lower()))) \
                .select("path", base_name(F.col("path")).alias("name"), "size_bytes")


# ----------------------------------------------------------------- handbooks

def required_ok(name: str) -> Column:
    """The required field is a JSON string that is not blank after trimming."""
    return F.col(f"{name}_is_string") & (F.coalesce(F.length(strip_edges(F.col(name))), F.lit(0)) > 0)


def _passes_fields() -> Column:
    ok = F.lit(True)
    for n in HANDBOOK_REQUIRED:
        ok = ok & required_ok(n)
    return ok


def flag_duplicate_keys(handbooks: DataFrame) -> DataFrame:
    """Entries with all required fields claim (short, version); later claimants are duplicates.

    The first index per key is a partial aggregation joined back on the key, so a
    key claimed by very many entries never gathers its entries in one task.
    """
    key = ["document_short", "document_version"]
    claim = handbooks.filter(_passes_fields())
    first = claim.groupBy(*key).agg(F.min("entry_index").alias("first_index"))
    return (claim.join(first, key, "inner")
            .withColumn("duplicate", F.col("entry_index") > F.col("first_index")))


def validate_handbooks(handbooks: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check entries in order; return (valid entries with their file size, one row per error).

    Stage 1: each required field must be a non-blank JSON string (one error per
    field, then stop). Stage 2: a repeated (short, version) of an earlier entry
    that passed stage 1 (then stop). Stage 3: the file ``handbooks/<filename>``
    must exist, be at most 50 MiB and not be empty.
    """
    field_errors = handbooks.select(
        "entry_index",
        F.explode(F.array_compact(F.array(*[F.when(~required_ok(n), F.lit(n)) for n in HANDBOOK_REQUIRED])))
         .alias("field"))
    field_errors = field_errors.select("entry_index", F.lit("missing_field").alias("code"), "field",
                                       F.lit(None).cast("bigint").alias("first_index"))

    flagged = flag_duplicate_keys(handbooks)
    dup_errors = flagged.filter(F.col("duplicate")).select(
        "entry_index", F.lit("duplicate").alias("code"), F.lit(None).cast("string").alias("field"), "first_index")

    f = files.select(F.col("path").alias("_path"), F.col("size_bytes").alias("file_size_bytes"))
    firsts = flagged.filter(~F.col("duplicate"))
    checked = firsts.join(f, F.concat(F.lit(HANDBOOK_FOLDER), F.col("filename")) == F.col("_path"), "left")
    code = (F.when(F.col("_path").isNull(), F.lit("not_found"))
             .when(F.col("file_size_bytes") > F.lit(HANDBOOK_MAX_BYTES), F.lit("too_large"))
             .when(F.col("file_size_bytes") == 0, F.lit("empty")))
    checked = checked.withColumn("_code", code)
    file_errors = checked.filter(F.col("_code").isNotNull()).select(
        "entry_index", F.col("_code").alias("code"), F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("bigint").alias("first_index"))
    valid = checked.filter(F.col("_code").isNull()).drop("_code", "_path", "first_index", "duplicate")
    errors = field_errors.unionByName(dup_errors).unionByName(file_errors)
    return valid, errors


def handbook_catalog_rows(valid: DataFrame) -> DataFrame:
    """Catalog columns of validated handbook entries."""
    return valid.select("document_short", "document_full", "fcic_number", "document_version", "reinsurance_year",
                        handbook_storage_path().alias("storage_path"), F.col("filename").alias("source_filename"),
                        "file_size_bytes", "rma_source_url", "notes", "entry_index", "filename")


def derive_document_paths(parsed_filings: DataFrame, handbooks: DataFrame) -> DataFrame:
    """Natural key and storage path of each valid filing and each complete handbook entry."""
    fil = parsed_filings.filter(F.col("valid")).select(
        F.lit("filing").alias("kind"), F.col("path").alias("ref"), filing_natural_key().alias("natural_key"),
        filing_storage_path().alias("storage_path"), base_name(F.col("path")).alias("source_filename"))
    hb = handbooks.filter(_passes_fields()).select(
        F.lit("handbook").alias("kind"), F.col("entry_index").cast("string").alias("ref"),
        F.concat(F.col("document_short"), F.lit("|"), F.col("document_version")).alias("natural_key"),
        handbook_storage_path().alias("storage_path"), F.col("filename").alias("source_filename"))
    return fil.unionByName(hb)


def lookup_documents(catalog: DataFrame, reinsurance_year: int, state_code: str | None = None,
                     county_code: str | None = None, commodity_code: str | None = None) -> DataFrame:
    """Catalogued filings of a year by place (state and county) or by commodity, flagged by which matched."""
    year = F.col("reinsurance_year") == F.lit(reinsurance_year)
    by_place = F.lit(False)
    if state_code is not None and county_code is not None:
        by_place = (F.col("state_code") == F.lit(state_code)) & (F.col("county_code") == F.lit(county_code))
    by_commodity = F.lit(False) if commodity_code is None else (F.col("commodity_code") == F.lit(commodity_code))
    out = catalog.withColumn("by_place", F.coalesce(by_place, F.lit(False))) \
                 .withColumn("by_commodity", F.coalesce(by_commodity, F.lit(False)))
    return out.filter(year & (F.col("by_place") | F.col("by_commodity")))


def lookup_handbooks(catalog: DataFrame, reinsurance_year: int | None = None,
                     fcic_number: str | None = None) -> DataFrame:
    """Catalogued handbooks of one reinsurance year and/or one FCIC number (exact match)."""
    out = catalog
    if reinsurance_year is not None:
        out = out.filter(F.col("reinsurance_year") == F.lit(reinsurance_year))
    if fcic_number is not None:
        out = out.filter(F.col("fcic_number") == F.lit(fcic_number))
    return out


def store_summary(outcomes: DataFrame) -> DataFrame:
    """One row: documents attempted, stored and failed in a store run."""
    return outcomes.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                        F.count_if(F.col("status") == "stored").cast("bigint").alias("stored"),
                        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"))

# SQL stating the expected result of these queries (DuckDB, tables registered as views under their names),
# compared with the Spark queries in the tests.
PARSED_FILINGS_SQL = r"""
WITH p AS (
  SELECT path, size_bytes, replace(path, '\', '/') AS n FROM document_files
), d AS (
  SELECT *, regexp_extract(n, '(?i)special_provisions/(\d{4})/(\d{8})/([^/]+)/([^/]+)/([^/]+\.pdf)$',
                           ['y', 'd', 'p', 'c', 'f']) AS m FROM p
), f AS (
  SELECT *, regexp_extract(m.f, '(?i)^(\d+)_(\d+)_(\d+)_(\d+)_(\d{8})\.pdf$', ['s', 'k', 'p2', 'c2', 'd2']) AS g
  FROM d
), v AS (
  SELECT *, coalesce(m.y <> '' AND g.s <> '' AND g.p2 = m.p AND g.c2 = m.c AND g.d2 = m.d
                     AND try_strptime(m.d, '%Y%m%d') IS NOT NULL, false) AS valid FROM f
)
SELECT path, size_bytes, valid,
       CASE WHEN valid THEN TRY_CAST(m.y AS SMALLINT) END AS reinsurance_year,
       CASE WHEN valid THEN g.s END AS state_code, CASE WHEN valid THEN g.k END AS county_code,
       CASE WHEN valid THEN g.p2 END AS insurance_plan_code, CASE WHEN valid THEN g.c2 END AS commodity_code,
       CASE WHEN valid THEN CAST(try_strptime(m.d, '%Y%m%d') AS DATE) END AS filing_date
FROM v
"""

PARSE_FILING_PATHS_SQL = f"""
SELECT path, valid, reinsurance_year, state_code, county_code, insurance_plan_code, commodity_code, filing_date
FROM ({PARSED_FILINGS_SQL})
"""

LATEST_FILINGS_SQL = f"""
SELECT reinsurance_year, state_code, county_code, insurance_plan_code, commodity_code, filing_date, path
FROM ({PARSED_FILINGS_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY reinsurance_year, state_code, county_code, insurance_plan_code,
                                        commodity_code ORDER BY filing_date DESC, path) = 1
"""

FILINGS_BY_YEAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reinsurance_year) AS INTEGER) AS rank, reinsurance_year, filings
FROM (SELECT reinsurance_year, count(*) AS filings FROM ({LATEST_FILINGS_SQL}) GROUP BY reinsurance_year)
"""

INVENTORY_FILES_SQL = r"""
SELECT path, regexp_extract(path, '([^/\\]*)$', 1) AS name, size_bytes
FROM document_files WHERE lower(path) LIKE '%.pdf'
"""
