"""Runnable jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding the source tables
(``adm_lines``, ``listing_pages``, ``file_manifest``, ``load_requests``,
``document_files``, ``handbook_entries``, one Parquet file each) and returns
the DataFrame of its report or table. Parameters that select a place, a year or
a page size have the defaults a routine run uses and can be overridden.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.layouts import layout
from furrow.operators import records as rec
from furrow.operators.dedup import dedup_last_wins as _dedup_last_wins
from furrow.operators.ordering import global_rank
from furrow.plans import changes, documents, loading, profiling, serving, staging, views, updates
from furrow.sinks import catalog
from furrow.sinks.warehouse import Warehouse
from furrow.sources import archives, listings, manifests
from furrow.session import new_work_dir, prepare, read_table, shared_dir, spread

CLD = layout("A01040")
YIELDS = layout("A01100")

RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _stamp(now: dt.datetime) -> str:
    """The batch of a log's rows: a run at a time replaces what the same run left there."""
    return now.strftime("%Y%m%dT%H%M%S%f")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(prepare(spark), root, "adm_lines"))


def _staged(spark: SparkSession, root: str) -> DataFrame:
    """The data lines staged once by record type, for reports over every layout."""
    return staging.stage_record_lines(_lines(spark, root))


# ---------------------------------------------------------------- record files

def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Stand-alone record files as one row per data line with its pipe-split fields."""
    lines = _lines(spark, root).filter(F.col("archive_name").isNull())
    data = rec.data_lines(lines)
    return data.select("file_name", "line_number", rec.split_fields(F.col("line")).alias("fields"))


def project_layout(spark: SparkSession, root: str) -> DataFrame:
    """Coverage-differential lines with key and value fields bound by position, untrimmed."""
    return rec.bind_raw(_lines(spark, root), CLD, ("adm_insurance_offer_id", "coverage_level_percent",
                                                  "coverage_type_code", "rate_differential_factor",
                                                  "released_date"))


def normalize_blanks(spark: SparkSession, root: str) -> DataFrame:
    """Yield lines trimmed, blanks to NULL, the two '' key columns kept as ''."""
    return rec.bind_clean(_lines(spark, root), YIELDS, ("adm_insurance_offer_id", "transitional_amount_code",
                                                        "leaf_year", "characteristic_name", "released_date")) \
              .select("file_name", "line_number", "adm_insurance_offer_id", "transitional_amount_code",
                      "leaf_year", "characteristic_name", "released_date")


def apply_column_policy(spark: SparkSession, root: str) -> DataFrame:
    """Coverage-differential rows without the always-dropped columns, with source_file."""
    names = CLD.kept_names
    df = rec.bind_clean(_lines(spark, root), CLD, names)
    return df.select("file_name", "line_number", "adm_insurance_offer_id", "released_date", "deleted_date",
                     "filing_date", "source_file")


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Coverage level and rate differential read by their longest numeric prefix."""
    return rec.numeric_values(_lines(spark, root), CLD, {"coverage_level_percent": "coverage_level_value",
                                                         "rate_differential_factor": "rate_differential_value"})


def enforce_schema(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per coverage-differential line: valid flag and every rejection reason.

    Rejected lines go to the warehouse's quarantine table with their reasons.
    """
    wh = warehouse or _warehouse(spark, "schema")
    typed = rec.typed_records(_lines(spark, root), CLD, keep_lines=True)
    checked = _once(typed.select("file_name", "archive_name", "line_number", "valid", "reasons", "line"))
    loading.quarantine(checked, CLD, wh, uuid.uuid4().hex)
    return checked.select("file_name", "line_number", "valid", "reasons")


def dedup_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """The last valid coverage-differential row per typed key, in (file, line) order."""
    typed = rec.typed_records(_lines(spark, root), CLD)
    return _dedup_last_wins(typed, CLD.key, valid="valid").select(
        "adm_insurance_offer_id", "coverage_level_percent", "coverage_type_code", "released_date",
        "file_name", "line_number", "rate_differential_factor")


def key_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage-differential keys whose rows differ in sub-county or option code."""
    return profiling.key_collisions(_lines(spark, root), CLD, ("sub_county_code", "insurance_option_code"))


def profile_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct, repeated and varying keys per target table before dedup."""
    return profiling.profile_keys(_staged(spark, root))


def approx_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, estimated distinct keys and estimated top-key share per target table."""
    return profiling.approx_key_profile(_staged(spark, root))


def rejected_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per target table and reason, with the first occurrence."""
    return profiling.rejected_rows_report(_staged(spark, root))


def rejected_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per record file and reason, with the first rejected line of each."""
    return profiling.rejected_by_file(_staged(spark, root))


def sample_errors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n rejected lines in (file, line) order and how many more there are."""
    return profiling.sample_errors(_staged(spark, root), n)


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    """Each record file and archive member with its type, target table, support and phase."""
    return loading.classify_files(_lines(spark, root))


def load_record_files(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                      now: dt.datetime = RUN_TIME) -> DataFrame:
    """Load every stand-alone record file into typed tables; per-file processed, rejected and upserted counts.

    Tables, quarantine and counts go to ``warehouse`` (a fresh one by default).
    """
    wh = warehouse or _warehouse(spark, "load")
    standalone = _lines(spark, root).filter(F.col("archive_name").isNull())
    counts = loading.load_record_files(spark, standalone, wh, now, run_id=uuid.uuid4().hex, log_files=True)
    return counts.select("file_name", "record_type", "target_table", "supported", "rows_processed",
                         "rows_rejected", "rows_upserted")


def load_landing_folder(spark: SparkSession, landing_root: str, warehouse: Warehouse | None = None,
                        now: dt.datetime = RUN_TIME) -> DataFrame:
    """Load the text files and ZIP archives below a folder; size, digest and counts of each file and member."""
    wh = warehouse or _warehouse(spark, "landing")
    return loading.load_folder(prepare(spark), landing_root, wh, now, run_id=uuid.uuid4().hex).drop("error")


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per archive member and per archive: rows processed, upserted and rejected."""
    lines = _lines(spark, root).where("archive_name IS NOT NULL")
    return loading.load_summary(lines, staging.stage_record_lines(lines))


def _members(spark: SparkSession, root: str) -> DataFrame:
    """The members of the archives that a load of the requests reads."""
    lines = loading.requested_lines(read_table(spark, root, "load_requests"), read_table(spark, root, "file_manifest"), _lines(spark, root))
    return loading.member_load_counts(lines, staging.stage_record_lines(lines))


def _outcomes(spark: SparkSession, root: str, members: DataFrame | None = None) -> DataFrame:
    members = _members(spark, root) if members is None else members
    return loading.archive_outcomes(read_table(spark, root, "load_requests"),
                                    read_table(spark, root, "file_manifest"), _lines(spark, root), members)


def load_record_archives(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                         now: dt.datetime = RUN_TIME) -> DataFrame:
    """Load the requested archives into typed tables, log them and mark successful ones parsed.

    Returns each requested key's outcome, types and counts.
    """
    wh = warehouse or _warehouse(spark, "archives")
    out = loading.load_archives(spark, read_table(prepare(spark), root, "load_requests"),
                                _manifest(spark, root), _lines(spark, root), wh, now, run_id=uuid.uuid4().hex)
    return out.select("manifest_key", "status", "record_types", "rows_processed", "rows_upserted",
                      "rows_rejected")


def apply_daily_archives(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                         now: dt.datetime = RUN_TIME) -> DataFrame:
    """Apply all archives to the stored tables one after another: the rows that each added, changed or merely repeated."""
    lines = _lines(spark, root).unionByName(read_table(spark, root, "adm_fact_lines"))
    return updates.apply_archives(spark, lines, warehouse or _warehouse(spark, "daily"), now, run_id=uuid.uuid4().hex)


def sync_archives(spark: SparkSession, root: str, published: str, landing_root: str, warehouse: Warehouse | None = None,
                  now: dt.datetime = RUN_TIME) -> DataFrame:
    """Land, register and load the listed actuarial archives that changed or are not loaded yet; one outcome per file name."""
    listed = listings.extract_listings(read_table(prepare(spark), root, "listing_pages"))
    return updates.sync_archives(spark, listed, _manifest(spark, root), published, landing_root, warehouse or _warehouse(spark, "sync"), now,
                                 run_id=uuid.uuid4().hex)


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total archive-load outcomes and the count of each status."""
    return loading.outcome_summary(_outcomes(spark, root))


def append_ingestion_log(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                         now: dt.datetime = RUN_TIME) -> DataFrame:
    """Append one audit row per loaded archive of a run to the ingestion log; return the log."""
    wh = warehouse or _warehouse(spark, "audit")
    members = _members(spark, root).checkpoint()
    rows = loading.ingestion_log_rows(_outcomes(spark, root, members), members).checkpoint()
    loading.append_ingestion_log(rows, wh, uuid.uuid4().hex, now, now)
    return wh.read_appended("ingestion_log").select("source", "filename", "record_type", "rows_processed",
                                                    "rows_upserted", "status", "error_message")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Logged loads newest start first."""
    members = _members(spark, root)
    rows = loading.ingestion_log_rows(_outcomes(spark, root, members), members)
    return loading.load_history(rows, read_table(spark, root, "load_requests"))


def mark_parsed(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """The manifest after marking fully successful archive loads as parsed."""
    marked = loading.mark_parsed(read_table(spark, root, "file_manifest"), _outcomes(spark, root), now)
    return marked.select("manifest_key", "parsed", "parsed_at")



# ------------------------------------------------------------- serving queries

def _loaded(spark: SparkSession, root: str, code: str, lines: DataFrame | None = None) -> DataFrame:
    return loading.loaded_table(_lines(spark, root) if lines is None else lines, layout(code))


def _once(df: DataFrame) -> DataFrame:
    """A loaded table that feeds several branches of one plan, materialized once.

    The branches prune different columns, so Spark cannot share their scans;
    without this the lines would be typed and deduplicated once per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _offers(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "A00030")


def _factors(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "A01040")


def coverage_differentials(spark: SparkSession, root: str, state_code: str = "31") -> DataFrame:
    """Coverage-level factors for every geography and crop the offers of one state cover."""
    selections = _offers(spark, root).filter(F.col("state_code") == F.lit(state_code))
    out = serving.coverage_differentials(_factors(spark, root), selections)
    return out.select("commodity_year", "state_code", "county_code", "commodity_code", "insurance_plan_code",
                      "adm_insurance_offer_id", "coverage_level_percent", "coverage_type_code", "released_date",
                      "rate_differential_factor", "unit_residual_factor")


def current_coverage_factors(spark: SparkSession, root: str) -> DataFrame:
    """Each offer's coverage-level factors from its most recent release."""
    columns = ("adm_insurance_offer_id", "coverage_level_percent", "coverage_type_code", "released_date",
               "rate_differential_factor")
    return serving.current_coverage_factors(_once(_factors(spark, root).select(*columns))).select(*columns)


def offer_release_history(spark: SparkSession, root: str) -> DataFrame:
    """How often each offer's coverage factors were re-released, and over what dates."""
    return serving.offer_release_history(_factors(spark, root))


def lookup_by_geography(spark: SparkSession, root: str, commodity_year: int = 2026, state_code: str = "31",
                        county_code: str = "109", commodity_code: str = "0081", plan: str | None = "01") -> DataFrame:
    """The offers of one place, crop, year and (optionally) plan."""
    out = serving.lookup_by_geography(_offers(spark, root), commodity_year, state_code, county_code,
                                      commodity_code, plan)
    return out.select("adm_insurance_offer_id", "reinsurance_year", "commodity_year", "commodity_code",
                      "insurance_plan_code", "state_code", "county_code", "type_code", "practice_code",
                      "unit_discount_id", "historical_yield_trend_id")


def lookup_yields_by_geography(spark: SparkSession, root: str) -> DataFrame:
    """Published transitional yields for the place, crop, year and plan of the first yields row."""
    out = serving.lookup_yields_by_geography(_loaded(spark, root, "A01100"))
    return out.select("adm_insurance_offer_id", "transitional_amount_code", "leaf_year", "released_date",
                      "commodity_year", "state_code", "county_code", "commodity_code", "insurance_plan_code",
                      "transitional_amount")


def label_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers with their codes resolved to names (NULL where a code is unknown)."""
    lines = _lines(spark, root)
    lookups = {table: loading.loaded_table(lines, layout(table)) for table, *_ in serving.OFFER_LABELS}
    out = serving.label_offers(loading.loaded_table(lines, layout("A00030")), lookups)
    return out.select("adm_insurance_offer_id", "state_name", "county_name", "commodity_name", "plan_name",
                      "type_name", "practice_name", "class_name")


def offer_facts(spark: SparkSession, root: str) -> DataFrame:
    """Coverage-differential facts beside their offer's year, state and county."""
    out = serving.offer_facts(_offers(spark, root), _factors(spark, root))
    return out.select("adm_insurance_offer_id", "offer_reinsurance_year", "offer_state_code", "offer_county_code",
                      "coverage_level_percent", "coverage_type_code", "released_date", "rate_differential_factor")


def offer_unit_discounts(spark: SparkSession, root: str, state_code: str = "31") -> DataFrame:
    """Every unit-discount row of the offers of one state."""
    offers = _offers(spark, root).filter(F.col("state_code") == F.lit(state_code))
    out = serving.offer_unit_discounts(offers, _loaded(spark, root, "A01090"))
    return out.select("adm_insurance_offer_id", "reinsurance_year", "unit_discount_id", "coverage_level_percent",
                      "area_low_quantity", "area_high_quantity", "optional_unit_discount_factor",
                      "basic_unit_discount_factor")


def _history(spark: SparkSession, root: str, trends: DataFrame | None = None) -> DataFrame:
    trends = _loaded(spark, root, "A01115") if trends is None else trends
    out = serving.offer_yield_history(_offers(spark, root), trends)
    return out.select("adm_insurance_offer_id", "reinsurance_year", "historical_yield_trend_id", "yield_year",
                      "yield_amount", "trended_yield_amount", "detrended_yield_amount")


def offer_yield_history(spark: SparkSession, root: str) -> DataFrame:
    """Raw, trended and detrended yields per offer and yield year."""
    return _history(spark, root)


def _methodology(spark: SparkSession, root: str, trends: DataFrame | None = None) -> DataFrame:
    trends = _loaded(spark, root, "A01115") if trends is None else trends
    out = serving.yield_methodology(trends, _loaded(spark, root, "A01120"))
    return out.select("reinsurance_year", "historical_yield_trend_id", "yield_year", "area_data_source_id",
                      "area_basis_code", "area_source_code", "index_value_code", "yield_conversion_factor",
                      "rate_method_code")


def yield_methodology(spark: SparkSession, root: str) -> DataFrame:
    """Each yield-history row with the methodology of its area data source."""
    return _methodology(spark, root)


def _area_counties(spark: SparkSession, root: str, trends: DataFrame | None = None) -> DataFrame:
    trends = _loaded(spark, root, "A01115") if trends is None else trends
    out = serving.production_area_counties(trends, _loaded(spark, root, "A01125"))
    return out.select("reinsurance_year", "historical_yield_trend_id", "production_area_id", "state_code",
                      "county_code", "production_area_state_code", "production_area_county_code")


def production_area_counties(spark: SparkSession, root: str) -> DataFrame:
    """The origin and area county pairs behind each yield series."""
    return _area_counties(spark, root)


def yield_series_with_areas(spark: SparkSession, root: str) -> DataFrame:
    """Offer yield history with methodology and the size of the production area."""
    trends = _once(_loaded(spark, root, "A01115"))
    out = serving.yield_series_with_areas(_history(spark, root, trends), _methodology(spark, root, trends),
                                          _area_counties(spark, root, trends))
    return out.select("adm_insurance_offer_id", "yield_year", "yield_amount", "area_basis_code",
                      "rate_method_code", "area_counties")


def offer_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct offer combinations behind the cascading filter."""
    return serving.offer_combinations(_offers(spark, root))


def offer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Offer counts per commodity year, commodity, plan, state and county."""
    return serving.offer_coverage(_offers(spark, root))


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """Archive coverage-differential rows merged into the stand-alone ones; NULL key parts never match."""
    lines = _lines(spark, root)
    target = loading.loaded_table(lines.filter(F.col("archive_name").isNull()), CLD)
    incoming = loading.loaded_table(lines.filter(F.col("archive_name").isNotNull()), CLD)
    out = serving.merged_with_origin(target, incoming, CLD.key, null_safe=False)
    return out.select("adm_insurance_offer_id", "coverage_level_percent", "coverage_type_code", "released_date",
                      "rate_differential_factor", "source_file", "origin")


def upsert_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Archive unit-discount rows merged into the stand-alone ones; NULL key parts are equal."""
    lines = _lines(spark, root)
    lay = layout("A01090")
    target = loading.loaded_table(lines.filter(F.col("archive_name").isNull()), lay)
    incoming = loading.loaded_table(lines.filter(F.col("archive_name").isNotNull()), lay)
    out = serving.merged_with_origin(target, incoming, lay.key, null_safe=True)
    return out.select("reinsurance_year", "unit_discount_id", "coverage_level_percent", "area_low_quantity",
                      "area_high_quantity", "optional_unit_discount_factor", "area_description", "origin")


# ------------------------------------------------------------ change detection

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "listing_pages")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "file_manifest")


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return listings.extract_listings(_pages(spark, root))


def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed data file of the stored listing pages, with UTC time, size and URL."""
    return _listed(spark, root).select("page_id", "position", "source", "year", "filename", "url", "remote_date",
                                       "remote_size")


def normalize_listing_times(spark: SparkSession, root: str) -> DataFrame:
    """The raw listing time of each listed file and its UTC reading at a fixed -06:00 offset."""
    return _listed(spark, root).select("page_id", "position", "raw_time", "remote_date")


def derive_file_locations(spark: SparkSession, root: str) -> DataFrame:
    """URL, manifest key and landing path of each listed file."""
    return listings.derive_file_locations(_listed(spark, root))


def _diff(spark: SparkSession, root: str) -> DataFrame:
    return changes.diff_listing(_listed(spark, root), _manifest(spark, root))


def diff_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each listed file classified as new, updated or unchanged against the manifest."""
    return _diff(spark, root).select("page_id", "position", "source", "filename", "change", "existing_date",
                                     "existing_size")


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    """The work list of new and updated files across all listings."""
    return changes.changed_files(_diff(spark, root)).select("page_id", "position", "source", "year", "filename",
                                                            "url", "change")


def files_not_landed(spark: SparkSession, root: str) -> DataFrame:
    """Changed files with no manifest entry yet."""
    out = changes.files_not_landed(changes.changed_files(_diff(spark, root)), _manifest(spark, root))
    return out.select("page_id", "position", "source", "year", "filename")


def scan_sources(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                 now: dt.datetime = RUN_TIME) -> DataFrame:
    """The latest listing entry per (source, year, file) classified against the manifest.

    The scan's per-source summary (new, updated, unchanged, unreadable) is appended
    to the ``scan_log`` of ``warehouse`` (a fresh one by default) with the scan time.
    """
    wh = warehouse or _warehouse(spark, "scans")
    out = changes.scan_sources(_listed(spark, root), _manifest(spark, root))
    wh.append("scan_log", changes.scan_record(out, now), _stamp(now))
    return out.select("source", "year", "filename", "remote_date", "remote_size", "change")


def scan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source: label and counts of new, updated, unchanged and unreadable entries."""
    return changes.scan_summary(_diff(spark, root))


def stale_manifest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries whose files no listing offers any more."""
    out = changes.stale_manifest_entries(_manifest(spark, root), _listed(spark, root))
    return out.select("manifest_key", "source", "filename", "downloaded_at", "parsed")


def manifest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files per source and how many are unparsed."""
    return changes.manifest_summary(_manifest(spark, root))


def list_files(spark: SparkSession, root: str, source: str | None = "adm") -> DataFrame:
    """Manifest entries of one source (None: all), newest download first."""
    return changes.list_files(_manifest(spark, root), source).select("rank", "manifest_key", "filename",
                                                                    "downloaded_at", "parsed")


def pending_loads(spark: SparkSession, root: str) -> DataFrame:
    """Each load request marked error, skipped or pending."""
    out = changes.pending_loads(read_table(prepare(spark), root, "load_requests"), _manifest(spark, root))
    return out.select("request_id", "manifest_key", "status")


# ------------------------------------------------------------------ documents

def _document_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "document_files")


def _handbooks(spark: SparkSession, root: str) -> DataFrame:
    return manifests.parse_handbook_entries(read_table(prepare(spark), root, "handbook_entries"))


def parse_filing_paths(spark: SparkSession, root: str) -> DataFrame:
    """Year, state, county, plan, commodity and filing date of each document path."""
    return documents.parse_filing_paths(_document_files(spark, root)).select(
        "path", "valid", *documents.FILING_KEY, "filing_date")


def filter_catalog(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Valid filings of one reinsurance year, before choosing the latest."""
    out = documents.filter_catalog(documents.parse_filing_paths(_document_files(spark, root)), year)
    return out.select("path", *documents.FILING_KEY, "filing_date")


def latest_filings(spark: SparkSession, root: str) -> DataFrame:
    """The latest filing per year, state, county, plan and commodity."""
    out = documents.latest_filings(documents.parse_filing_paths(_document_files(spark, root)))
    return out.select(*documents.FILING_KEY, "filing_date", "path")


def discovery_summary(spark: SparkSession, root: str, year: int | None = 2026) -> DataFrame:
    """Files scanned, unparseable, outside the year, and distinct surviving keys."""
    pdfs = documents.inventory_files(_document_files(spark, root))
    return documents.discovery_summary(documents.parse_filing_paths(pdfs), year)


def filings_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Surviving latest filings per reinsurance year."""
    survivors = documents.latest_filings(documents.parse_filing_paths(_document_files(spark, root)))
    return documents.filings_by_year(survivors)


def derive_document_paths(spark: SparkSession, root: str) -> DataFrame:
    """Natural key and storage path of each filing and handbook."""
    return documents.derive_document_paths(documents.parse_filing_paths(_document_files(spark, root)),
                                           _handbooks(spark, root))


def inventory_files(spark: SparkSession, root: str, extension: str = ".pdf") -> DataFrame:
    """Document-tree files with the wanted extension: path, base name and size."""
    return documents.inventory_files(_document_files(spark, root), extension)


def read_handbook_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Handbook manifest entries as typed rows that keep each required field's JSON type."""
    return _handbooks(spark, root)


def validate_handbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every handbook manifest error, one row per error, with its first failing check."""
    _, errors = documents.validate_handbooks(_handbooks(spark, root), _document_files(spark, root))
    return errors


def flag_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Handbook entries repeating an earlier entry's short name and version."""
    return documents.flag_duplicate_keys(_handbooks(spark, root)).select(
        "entry_index", "document_short", "document_version", "first_index", "duplicate")


def list_handbooks(spark: SparkSession, root: str) -> DataFrame:
    """Validated handbooks by short name, then version descending as text."""
    valid, _ = documents.validate_handbooks(_handbooks(spark, root), _document_files(spark, root))
    rows = documents.handbook_catalog_rows(valid)
    ranked = global_rank(rows, [F.col("document_short").asc(), F.col("document_version").desc(),
                                F.col("entry_index").asc()])
    return ranked.select("rank", "document_short", "document_version", "document_full", "storage_path")


# ----------------------------------------------------------- catalog ingests

def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh warehouse folder for this run under the session's shared folder."""
    return Warehouse(spark, new_work_dir(spark, purpose))


def ingest_filings(spark: SparkSession, root: str, year: int | None = None, dry_run: bool = False,
                   contents: DataFrame | None = None, warehouse: Warehouse | None = None,
                   now: dt.datetime = RUN_TIME) -> DataFrame:
    """The latest special-provisions filing per year, state, county, plan and commodity.

    Unless ``dry_run``, winners' bytes (from ``contents``: path, content) are
    stored and the catalog upserted in ``warehouse`` (a fresh one by default).
    """
    wh = None if dry_run else (warehouse or _warehouse(spark, "filings"))
    out = catalog.ingest_filings(_document_files(spark, root), wh, now, year=year, contents=contents,
                                 dry_run=dry_run)
    if wh is not None:
        # the run's counts: files scanned, unparseable, outside the year, surviving keys
        wh.append("ingest_reports", out["summary"].withColumn("ingested_at", F.lit(now).cast("timestamp")), _stamp(now))
    return out["catalog"].select(*documents.FILING_KEY, "filing_date", "storage_path", "file_size_bytes",
                                 "source_filename")


def lookup_documents(spark: SparkSession, root: str, reinsurance_year: int = 2026, state_code: str = "31",
                     county_code: str = "109", commodity_code: str = "0081") -> DataFrame:
    """Catalogued filings of a year by place or by commodity."""
    rows = catalog.ingest_filings(_document_files(spark, root), None, RUN_TIME, dry_run=True)["catalog"]
    out = documents.lookup_documents(rows, reinsurance_year, state_code, county_code, commodity_code)
    return out.select(*documents.FILING_KEY, "filing_date", "storage_path", "by_place", "by_commodity")


def ingest_handbooks(spark: SparkSession, root: str, document_short: str | None = None, dry_run: bool = False,
                     contents: DataFrame | None = None, warehouse: Warehouse | None = None,
                     now: dt.datetime = RUN_TIME, on_errors: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The handbook catalog, or no rows (and no writes) when any manifest entry fails validation.

    All validation errors go to the warehouse's log ``handbook_errors``, and to ``on_errors`` if it is given.
    """
    wh = None if dry_run else (warehouse or _warehouse(spark, "handbooks"))
    out = catalog.ingest_handbooks(_handbooks(spark, root), _document_files(spark, root), wh, now,
                                   document_short=document_short, contents=contents, dry_run=dry_run)
    if wh is not None:
        wh.append("handbook_errors", out["errors"], _stamp(now))
    if on_errors is not None and not out["errors"].isEmpty():
        on_errors(out["errors"])
    return out["catalog"].select("document_short", "document_full", "fcic_number", "document_version",
                                 "reinsurance_year", "storage_path", "source_filename", "file_size_bytes",
                                 "rma_source_url", "notes")


# -------------------------------------------------------------- serving views

def refresh_serving_views(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the filter-combination and county-coverage summaries of the loaded offers.

    Each view is written as a new version, so readers see the old or the new one,
    never a partial one. The duration of each view's refresh is appended to the log
    ``view_refreshes``. Returns the county coverage view as stored.
    """
    wh = warehouse or _warehouse(spark, "serving")
    columns = dict.fromkeys(serving.COMBINATION_DIMENSIONS + serving.COVERAGE_DIMENSIONS)
    offers = _once(_offers(spark, root).select(*columns))
    wh.append("view_refreshes", views.refresh_views(offers, wh), uuid.uuid4().hex)
    return wh.read(views.COVERAGE_VIEW)


# ------------------------------------------------------------------ archives

def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of each registered-type member of the manifest's archives, with a row per missing archive."""
    return archives.archive_lines(_manifest(spark, root), _lines(spark, root))


def register_landed_files_at(spark: SparkSession, listed: DataFrame, manifest: DataFrame, landing_root: str,
                             now: dt.datetime = RUN_TIME) -> DataFrame:
    """The manifest after registering the files landed under ``landing_root`` (SHA-256, size, parsed reset)."""
    landed = listings.read_landed_files(spark, landing_root)
    return changes.register_files(landed, listed, manifest, now)
