"""Runnable reports over everything that was published: the record lines of both line tables.

Like :mod:`furrow.jobs`, each function takes a SparkSession and the folder of the source tables. The tables that
a report needs are what a full load of ``adm_lines`` and ``adm_fact_lines`` leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.jobs import RUN_TIME
from furrow.layouts import BY_TABLE
from furrow.plans import audits, loading, releases, serving, staging
from furrow.session import new_work_dir, prepare, read_table, spread
from furrow.sinks import catalog
from furrow.sinks.warehouse import Warehouse

SHEET_PLACE = ("commodity_year", "state_code", "county_code", "commodity_code")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The loaded tables of these names; the lines are staged once by record type."""
    columns = list(staging.STAGED_COLUMNS)
    types = [BY_TABLE[n].code for n in names]
    lines = read_table(prepare(spark), root, "adm_lines").select(columns).unionByName(read_table(spark, root, "adm_fact_lines").select(columns))
    # a file's record type is in its name: other files are dropped by the scan's own filter
    wanted = reduce(lambda a, b: a | b, [F.col("file_name").contains(t) for t in types])
    lines = spread(lines.where(wanted))
    staged = staging.stage_record_lines(lines) if len(names) > 1 else lines
    return [loading.loaded_table(staged, BY_TABLE[n]) for n in names]


def release_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every published price, base rate and coverage factor that changed between two releases of an offer."""
    names = ("adm_prices", "base_rates", "coverage_level_differential")
    return reduce(DataFrame.unionByName, [releases.release_changes(t, BY_TABLE[n]) for n, t in zip(names, _tables(spark, root, *names))])


def deadline_calendar(spark: SparkSession, root: str) -> DataFrame:
    """How many offers of each crop, state and plan fall due on each date."""
    return releases.deadline_calendar(*_tables(spark, root, "adm_dates"))


def rate_composition(spark: SparkSession, root: str) -> DataFrame:
    """Each offer's current base rate beside its current factors for every coverage level."""
    return releases.rate_composition(*_tables(spark, root, "coverage_level_differential", "base_rates")).select(
        "adm_insurance_offer_id", "coverage_level_percent", "coverage_type_code", "commodity_year", "state_code", "county_code", "commodity_code",
        "insurance_plan_code", "factor_release", "rate_release", "reference_rate", "exponent_value", "fixed_rate", "base_rate",
        "rate_differential_factor", "unit_residual_factor", "enterprise_unit_residual_factor", "whole_farm_unit_residual_factor")


def offer_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The projected and harvest price of every offer in each release."""
    prices, = _tables(spark, root, "adm_prices")
    return prices.select("adm_insurance_offer_id", "released_date", "projected_price", "harvest_price")


def base_rate_lookup(spark: SparkSession, root: str, commodity_year: int = 2026, state_code: str = "31", county_code: str = "109",
                     commodity_code: str = "0081", plan: str | None = "01") -> DataFrame:
    """The published base rates of one place, crop, year and plan, in all releases."""
    rates, = _tables(spark, root, "base_rates")
    return serving.lookup_by_geography(rates, commodity_year, state_code, county_code, commodity_code, plan).select(
        "adm_insurance_offer_id", "released_date", "type_code", "practice_code", "coverage_level_percent", "reference_amount", "reference_rate",
        "exponent_value", "fixed_rate", "base_rate", "prior_year_base_rate")


def rate_changes_by_state(spark: SparkSession, root: str) -> DataFrame:
    """How published rates compare with the prior year's for each year, crop, plan and state."""
    return releases.rate_changes_by_state(*_tables(spark, root, "base_rates"))


def terms_at_sales_closing(spark: SparkSession, root: str) -> DataFrame:
    """The price and base rate that stood published when sales of each offer closed."""
    return releases.terms_at_sales_closing(*_tables(spark, root, "adm_dates", "adm_prices", "base_rates")).select(
        "adm_insurance_offer_id", "sales_closing_date", "price_release", "projected_price", "price_changed", "rate_release",
        "reference_rate", "base_rate", "rate_changed")


def audit_table_links(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every link between the loaded tables that point nowhere."""
    names = list(dict.fromkeys(n for child, parent, _ in audits.LINKS for n in (child, parent)))
    return audits.audit_table_links(dict(zip(names, _tables(spark, root, *names))))


def audit_yield_series(spark: SparkSession, root: str) -> DataFrame:
    """Whether every published yield series can be charted."""
    return audits.audit_yield_series(*_tables(spark, root, "historical_yield_trend", "insurance_offers"))


def match_offers_to_filings(spark: SparkSession, root: str) -> DataFrame:
    """Every policy with offers or a special-provisions filing, and what it lacks."""
    filings = catalog.ingest_filings(read_table(spark, root, "document_files"), None, RUN_TIME, dry_run=True)["catalog"]
    return audits.match_offers_to_filings(*_tables(spark, root, "insurance_offers"), filings)


def county_program_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many counties gained or lost each crop's program from one year to the next."""
    return audits.county_program_changes(*_tables(spark, root, "insurance_offers"))


def publish_offer_sheets(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish one wide table of all offers with names, prices, rates and deadlines, laid out for lookups; returns it as stored."""
    labels = serving.OFFER_LABELS[:4]
    offers, prices, rates, dates, factors, trends, *lookups = _tables(
        spark, root, "insurance_offers", "adm_prices", "base_rates", "adm_dates", "coverage_level_differential", "historical_yield_trend", *[n for n, *_ in labels])
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "sheets"))
    sheets = serving.offer_sheets(serving.label_offers(offers, dict(zip([n for n, *_ in labels], lookups)), labels), prices, rates, dates, factors,
                                  serving.offer_yield_history(offers, trends))
    serving.publish(wh, "offer_sheets", sheets, SHEET_PLACE)
    return wh.read("offer_sheets")
