"""Checks of the loaded tables against each other: links, yield series, filings and counties."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.layouts import layout
from furrow.plans.documents import FILING_KEY
from furrow.plans.serving import ALL_OFFER_LABELS, OFFER, RY

FACTS = ("adm_prices", "adm_dates", "base_rates", "yields", "coverage_level_differential")
# Every link between the tables: child, parent, and the columns of each that must agree.
LINKS = (
    *((fact, "insurance_offers", ((OFFER, OFFER),)) for fact in FACTS),
    *((child, parent, ((RY, RY), (key, key))) for child, parent, key in (
        ("insurance_offers", "unit_discount", "unit_discount_id"),
        ("insurance_offers", "historical_yield_trend", "historical_yield_trend_id"),
        ("historical_yield_trend", "area_data_sources", "area_data_source_id"),
        ("historical_yield_trend", "production_areas", "production_area_id"))),
    *(("insurance_offers", table, pairs) for table, pairs, *_ in ALL_OFFER_LABELS),
)


def _link_rows(name: str, table: DataFrame) -> DataFrame:
    """A table's rows as ends of its links: the link's number, the key (NULL if a part is), and whether it is the child's end."""
    def end(link: int, columns: list[str], child: bool) -> Column:
        key = F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]), F.to_json(F.array(*[F.col(c).cast("string") for c in columns])))
        return F.struct(F.lit(link).alias("link"), key.alias("key"), F.lit(child).alias("child"))

    ends = [end(i, [p[side] for p in pairs], side == 0) for i, (child, parent, pairs) in enumerate(LINKS)
            for side, own in enumerate((child, parent)) if own == name]
    return table.select(F.inline(F.array(*ends)))


def audit_table_links(tables: dict[str, DataFrame]) -> DataFrame:
    """For each of ``LINKS``: rows of the child table, rows without a value to link by, rows that point nowhere, and their distinct values.

    Both ends of all links are counted by link and key in one aggregation, so no table is joined with another and a
    common key is counted before it moves. A table that is absent counts as empty.
    """
    ends = reduce(DataFrame.unionByName, [_link_rows(name, table) for name, table in tables.items()])
    keys = ends.groupBy("link", "key").agg(F.count_if("child").alias("rows"), F.count_if(~F.col("child")).alias("parents"))
    lost = F.col("key").isNotNull() & (F.col("parents") == 0) & (F.col("rows") > 0)
    found = keys.groupBy("link").agg(
        F.sum("rows").alias("child_rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("unlinked"),
        F.sum(F.when(lost, F.col("rows"))).alias("orphans"), F.count_if(lost).alias("orphan_keys"))
    links = ends.sparkSession.createDataFrame([(i, child, parent) for i, (child, parent, _) in enumerate(LINKS)], "link int, child_table string, parent_table string")
    counts = ["child_rows", "unlinked", "orphans", "orphan_keys"]
    return links.join(found, "link", "left").na.fill(0, counts).select("child_table", "parent_table", *counts)


def audit_yield_series(trends: DataFrame, offers: DataFrame) -> DataFrame:
    """Whether each yield series can be charted: its years, longest run of years, blanks, sources and areas, and the offers that use it.

    A NULL source or area counts as one more value, so that 1 means constant.
    """
    series = [RY, "historical_yield_trend_id"]
    kinds = lambda c: (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")
    found = trends.groupBy(*series).agg(
        F.min("yield_year").alias("first_year"), F.max("yield_year").alias("last_year"), F.array_sort(F.collect_set(F.col("yield_year").cast("int"))).alias("all"),
        F.count_if(F.col("yield_amount").isNull()).alias("blank_yields"),
        kinds("area_data_source_id").alias("data_sources"), kinds("production_area_id").alias("production_areas"))
    # consecutive years keep the same distance from their places
    runs = F.expr("transform(all, (y, i) -> y - i)")
    longest = F.expr("array_max(transform(array_distinct(runs), r -> size(filter(runs, x -> x = r))))").cast("bigint")
    used = offers.groupBy(*series).agg(F.count("*").alias("offers"))
    return (found.withColumn("runs", runs).withColumn("longest_run", longest).withColumn("years", F.size("all").cast("bigint"))
            .join(used, series, "left").na.fill(0, ["offers"])
            .select(*series, "first_year", "last_year", "years", "longest_run", "blank_yields", "data_sources", "production_areas", "offers"))


def match_offers_to_filings(offers: DataFrame, filings: DataFrame) -> DataFrame:
    """Every policy with offers or a filing: its number of offers, and the filing. A policy with a NULL part has no filing."""
    counted = offers.groupBy(*FILING_KEY).agg(F.count("*").alias("offers"))
    filed = filings.select(*[F.col(c).cast(layout("A00030").field(c).spark_type).alias(c) for c in FILING_KEY], "filing_date", "storage_path")
    return counted.join(filed, list(FILING_KEY), "full_outer").na.fill(0, ["offers"]).select(*FILING_KEY, "offers", "filing_date", "storage_path")


def county_program_changes(offers: DataFrame) -> DataFrame:
    """How many counties of each state have a crop's program in a year, and gained or lost it since the year before.

    A year is compared only if the offers include the year before. A program that left a state has a row without counties.
    """
    program = ["commodity_code", "insurance_plan_code", "state_code"]
    there = offers.select("commodity_year", *program, "county_code").dropna().distinct()
    turns = there.select(F.inline(F.expr("array(struct(commodity_year AS year, true AS now), struct(CAST(commodity_year + 1 AS smallint) AS year, false AS now))")), *program, "county_code")
    both = turns.groupBy("year").agg(F.count_distinct("now").alias("sides")).where("sides = 2").select("year")
    counties = turns.join(both, "year", "left_semi").groupBy("year", *program, "county_code").agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    return counties.groupBy(F.col("year").alias("commodity_year"), *program).agg(
        F.count_if("now").alias("counties"), F.count_if(F.expr("now AND NOT before")).alias("gained"), F.count_if(F.expr("before AND NOT now")).alias("lost"))
