"""Serving queries over the loaded star schema.

Every function takes loaded tables (one row per key, as a load leaves them; see
:func:`furrow.plans.loading.loaded_table`) and returns a lazy DataFrame. The
offer table is the hub: fact tables join to it by offer id, the yield-history
and unit-discount tables by their id plus the reinsurance year, and lookups by
their codes.

Joins are written as plain equi-joins. Adaptive execution chooses the strategy at
run time from measured sizes: a lookup or a small selection is broadcast only
when its materialized size is under ``spark.sql.autoBroadcastJoinThreshold``,
otherwise both sides shuffle on the key and skewed partitions (the re-published
hot offer) are split by the skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.merge import upsert as merge_upsert
from furrow.operators.merge import upsert_null_safe as merge_upsert_null_safe
from furrow.sinks.warehouse import Warehouse

OFFER = "adm_insurance_offer_id"
RY = "reinsurance_year"
GEOGRAPHY = ("commodity_year", "state_code", "county_code", "commodity_code", "insurance_plan_code")

# The default dimensions of the two serving summaries of offers.
COMBINATION_DIMENSIONS = ("commodity_year", "state_code", "commodity_code", "insurance_plan_code", "type_code",
                          "practice_code")
COVERAGE_DIMENSIONS = ("commodity_year", "commodity_code", "insurance_plan_code", "state_code", "county_code")


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _eq(col: str, value) -> Column:
    return F.col(col) == F.lit(value)


def lookup_by_geography(offers: DataFrame, commodity_year: int, state_code: str, county_code: str,
                        commodity_code: str, plan: str | None = None) -> DataFrame:
    """Offers for one place, crop and year; ``plan`` None means any plan. Exact text equality."""
    cond = [_eq("commodity_year", commodity_year), _eq("state_code", state_code), _eq("county_code", county_code),
            _eq("commodity_code", commodity_code)]
    if plan is not None:
        cond.append(_eq("insurance_plan_code", plan))
    return offers.filter(_all(cond))


def coverage_differentials(factors: DataFrame, selections: DataFrame) -> DataFrame:
    """Every coverage-level factor whose own year, state, county, crop and plan equal a selection.

    Both coverage types and every release stay separate rows. The selections are
    a semi-join: they filter, never multiply, the factor rows.
    """
    sel = selections.select(*GEOGRAPHY).distinct()
    return factors.join(sel, list(GEOGRAPHY), "left_semi")


def current_coverage_factors(factors: DataFrame) -> DataFrame:
    """Each offer's factors from its most recent release only.

    The newest release per offer is a partial aggregation (one row per offer per
    task before the shuffle), then an equi-join on (offer, release): the hot offer's
    rows spread over its releases instead of landing in one window partition.
    """
    latest = factors.groupBy(OFFER).agg(F.max("released_date").alias("released_date")) \
                    .filter(F.col("released_date").isNotNull())
    return factors.join(latest, [OFFER, "released_date"], "left_semi")


def offer_release_history(factors: DataFrame) -> DataFrame:
    """Per offer: distinct releases, first and last release (text order) and row count."""
    return factors.groupBy(OFFER).agg(
        F.count_distinct("released_date").cast("bigint").alias("releases"),
        F.min("released_date").alias("first_release"),
        F.max("released_date").alias("last_release"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def first_selection(table: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The ``columns`` of the first row of ``table`` in ``order`` (a one-row DataFrame)."""
    return table.orderBy(*order).select(*columns).limit(1)


def match_selection(table: DataFrame, selection: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` equal to the (one-row) selection on ``columns``, NULL equal to NULL."""
    sel = selection.select(*[F.col(c).alias(f"_sel_{c}") for c in columns])
    cond = _all([F.col(c).eqNullSafe(F.col(f"_sel_{c}")) for c in columns])
    # the selection holds at most one row (a limit of 1), so broadcasting it is safe
    return table.join(F.broadcast(sel), cond, "left_semi")


def lookup_yields_by_geography(yields: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Transitional yields for one place, crop, year and plan.

    Without an explicit selection, the geography of the yields row with the
    smallest offer id (then smallest release) is used.
    """
    if selection is None:
        selection = first_selection(yields, GEOGRAPHY, [F.col(OFFER).asc_nulls_last(),
                                                        F.col("released_date").asc_nulls_last()])
    return match_selection(yields, selection, GEOGRAPHY)


# The code lookups an offer resolves: (lookup table, join columns as (offer column, lookup column),
# name column in the lookup, output name).
OFFER_LABELS = (
    ("states", (("state_code", "state_code"),), "state_name", "state_name"),
    ("counties", (("state_code", "state_code"), ("county_code", "county_code")), "county_name", "county_name"),
    ("commodities", (("commodity_code", "commodity_code"), ("commodity_year", "commodity_year")),
     "commodity_name", "commodity_name"),
    ("insurance_plans", (("insurance_plan_code", "plan_code"),), "plan_name", "plan_name"),
    ("type_codes", (("commodity_code", "commodity_code"), ("type_code", "type_code")), "type_name", "type_name"),
    ("practice_types", (("commodity_code", "commodity_code"), ("practice_code", "practice_code")),
     "practice_name", "practice_name"),
    ("classes", (("class_code", "class_code"),), "class_name", "class_name"),
)


# The remaining single-code lookups of an offer; with OFFER_LABELS they resolve all 14 code tables.
MORE_OFFER_LABELS = (
    ("commodity_types", (("commodity_type_code", "commodity_type_code"),), "commodity_type_name",
     "commodity_type_name"),
    ("intended_uses", (("intended_use_code", "intended_use_code"),), "intended_use_name", "intended_use_name"),
    ("irrigation_practices", (("irrigation_practice_code", "irrigation_practice_code"),),
     "irrigation_practice_name", "irrigation_practice_name"),
    ("cropping_practices", (("cropping_practice_code", "cropping_practice_code"),), "cropping_practice_name",
     "cropping_practice_name"),
    ("organic_practices", (("organic_practice_code", "organic_practice_code"),), "organic_practice_name",
     "organic_practice_name"),
    ("intervals", (("interval_code", "interval_code"), (RY, RY)), "interval_name", "interval_name"),
    ("sub_classes", (("sub_class_code", "sub_class_code"), (RY, RY)), "sub_class_name", "sub_class_name"),
)
ALL_OFFER_LABELS = OFFER_LABELS + MORE_OFFER_LABELS


def label_offers(offers: DataFrame, lookups: dict[str, DataFrame], labels=OFFER_LABELS) -> DataFrame:
    """Resolve codes to names with left joins; offers with unknown codes keep NULL names.

    Each lookup is unique on its join columns (a loaded table is one row per key),
    so no join can add rows: the output has exactly one row per offer.
    """
    out = offers
    for table, pairs, name_col, alias in labels:
        lk = lookups[table]
        renamed = lk.select(*[F.col(lc).alias(f"_{alias}_{i}") for i, (_, lc) in enumerate(pairs)],
                            F.col(name_col).alias(alias))
        cond = _all([F.col(oc) == F.col(f"_{alias}_{i}") for i, (oc, _) in enumerate(pairs)])
        out = out.join(renamed, cond, "left").drop(*[f"_{alias}_{i}" for i in range(len(pairs))])
    return out


def offer_facts(offers: DataFrame, facts: DataFrame, offer_columns: Sequence[str] = (RY, "state_code", "county_code"),
                prefix: str = "offer_") -> DataFrame:
    """One offer-keyed fact table beside its offers (inner join on the offer id).

    Only one fact table at a time: each is 1:N to offers, so joining two would
    multiply rows. The offer columns are renamed with ``prefix``.
    """
    o = offers.select(OFFER, *[F.col(c).alias(prefix + c) for c in offer_columns])
    return facts.join(o, OFFER, "inner")


def offer_unit_discounts(offers: DataFrame, discounts: DataFrame) -> DataFrame:
    """Every unit-discount row of each offer, matched on unit_discount_id and reinsurance year.

    Unbanded rows (NULL coverage level and bounds) are kept.
    """
    # offers without an id match nothing; left in, they would all be shuffled to one task
    o = offers.select(OFFER, RY, "unit_discount_id").where("unit_discount_id IS NOT NULL")
    return o.join(discounts, ["unit_discount_id", RY], "inner")


def offer_yield_history(offers: DataFrame, trends: DataFrame) -> DataFrame:
    """Raw, trended and detrended yield per offer and yield year."""
    o = offers.select(OFFER, RY, "historical_yield_trend_id").where("historical_yield_trend_id IS NOT NULL")
    return o.join(trends, ["historical_yield_trend_id", RY], "inner")


METHOD_COLUMNS = ("area_basis_code", "area_source_code", "index_value_code", "yield_conversion_factor",
                  "rate_method_code")


def yield_methodology(trends: DataFrame, sources: DataFrame) -> DataFrame:
    """Each yield-history row with its area data source's methodology (left join)."""
    s = sources.select(RY, "area_data_source_id", *METHOD_COLUMNS)
    return trends.join(s, [RY, "area_data_source_id"], "left")


def production_area_counties(trends: DataFrame, areas: DataFrame) -> DataFrame:
    """The county pairs behind each yield series.

    Yield rows are first reduced to one row per (year, series, area id), so the
    join multiplies series by their county pairs, not yield years by pairs.
    """
    series = (trends.filter(F.col("production_area_id").isNotNull())
              .select(RY, "historical_yield_trend_id", "production_area_id").distinct())
    return series.join(areas, [RY, "production_area_id"], "inner")


def yield_series_with_areas(history: DataFrame, methodology: DataFrame, area_counties: DataFrame) -> DataFrame:
    """Offer yield history with its area basis, rate method and number of area county pairs."""
    m = methodology.select(RY, "historical_yield_trend_id", "yield_year", "area_basis_code", "rate_method_code")
    sizes = area_counties.groupBy(RY, "historical_yield_trend_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("area_counties"))
    keys = [RY, "historical_yield_trend_id"]
    return (history.join(m, keys + ["yield_year"], "left")
            .join(sizes, keys, "left")
            .withColumn("area_counties", F.coalesce(F.col("area_counties"), F.lit(0).cast("bigint"))))


def offer_combinations(offers: DataFrame, dimensions: Sequence[str] = COMBINATION_DIMENSIONS) -> DataFrame:
    """The distinct combinations behind a cascading filter; NULLs form their own value."""
    return offers.select(*dimensions).distinct()


def offer_coverage(offers: DataFrame, dimensions: Sequence[str] = COVERAGE_DIMENSIONS) -> DataFrame:
    """Offer count per group, for map shading; NULLs group together."""
    return offers.groupBy(*dimensions).agg(F.count(F.lit(1)).cast("bigint").alias("offer_count"))


def merged_with_origin(target: DataFrame, incoming: DataFrame, key: Sequence[str], *, null_safe: bool) -> DataFrame:
    """The result of merging ``incoming`` into ``target``, with an ``origin`` column."""
    merge = merge_upsert_null_safe if null_safe else merge_upsert
    return merge(target, incoming, key, origin=True)


def offer_sheets(labelled: DataFrame, prices: DataFrame, rates: DataFrame, dates: DataFrame, factors: DataFrame, history: DataFrame) -> DataFrame:
    """One wide row for each labelled offer: names, the facts of its latest releases, and how many factors and yields it has."""
    from furrow.plans.releases import newest_rows
    out = labelled.select(OFFER, *GEOGRAPHY, "state_name", "county_name", "commodity_name", "plan_name")
    for facts, columns in ((prices, ("projected_price", "harvest_price")), (rates, ("reference_rate", "exponent_value", "fixed_rate", "base_rate")),
                           (dates, ("sales_closing_date", "final_planting_date", "acreage_reporting_date"))):
        out = out.join(newest_rows(facts).select(OFFER, *columns), OFFER, "left")
    for rows, name in ((current_coverage_factors(factors), "coverage_factors"), (history, "yield_years")):
        out = out.join(rows.groupBy(OFFER).agg(F.count("*").alias(name)), OFFER, "left")
    return out.na.fill(0, ["coverage_factors", "yield_years"])


def publish(warehouse: Warehouse, table: str, rows: DataFrame, place: Sequence[str]) -> None:
    """Write a table for lookups by ``place``: range-partitioned and sorted by it.

    Each file then holds a narrow range of places, so a filter on them skips all other files and row groups by their
    statistics. Readers see the old version of the table or the whole new one.
    """
    warehouse.write(table, rows.repartitionByRange(*place).sortWithinPartitions(*place))
