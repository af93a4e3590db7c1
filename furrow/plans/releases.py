"""Questions about what the publisher changed from release to release, and what stands published now.

Facts of an offer are published again and again, and each release keeps its own row. All functions take loaded
tables (one row per key). Release dates compare as text, and a row without one belongs to no release.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.layouts import Layout, layout
from furrow.plans.serving import OFFER, current_coverage_factors

RELEASE = "released_date"
YEARS = ("reinsurance_year", "commodity_year")
PROGRAM = ("commodity_year", "commodity_code", "insurance_plan_code", "state_code")


def measures(lay: Layout) -> list[str]:
    """The numeric columns of a fact table that a release may change."""
    return [f.name for f in lay.kept if f.numeric and f.name not in lay.key and f.name not in YEARS]


def release_changes(table: DataFrame, lay: Layout) -> DataFrame:
    """One row for each number that differs from the release before, to and from NULL included.

    The rows that share all key parts but the release date form a series, which has at most one row a day.
    """
    names = measures(lay)
    series = [k for k in lay.key if k != RELEASE]
    order = Window.partitionBy(*series).orderBy(RELEASE)
    now = F.struct(RELEASE, *names)
    pairs = table.where(F.col(RELEASE).isNotNull()).select(*series, now.alias("now"), F.lag(now).over(order).alias("before")).where("before IS NOT NULL")
    values = ", ".join(f"struct('{n}' AS column_name, CAST(before.{n} AS decimal(20, 9)) AS old_value, CAST(now.{n} AS decimal(20, 9)) AS new_value)" for n in names)
    part = [F.col(c) if c in series else F.lit(None).cast(layout("A01040").field(c).spark_type).alias(c) for c in ("coverage_level_percent", "coverage_type_code")]
    return (pairs.select(*series, "now.released_date", F.col("before.released_date").alias("previous_released_date"),
                         F.explode(F.expr(f"filter(array({values}), x -> NOT x.old_value <=> x.new_value)")).alias("change"))
            .select(F.lit(lay.table).alias("table_name"), OFFER, *part, RELEASE, "change.column_name", "previous_released_date",
                    "change.old_value", "change.new_value"))


def newest_rows(table: DataFrame) -> DataFrame:
    """Each offer's row of its latest release, of a fact table with one row per offer and release."""
    known = table.where(F.col(OFFER).isNotNull() & F.col(RELEASE).isNotNull())
    rank = F.row_number().over(Window.partitionBy(OFFER).orderBy(F.col(RELEASE).desc()))
    return known.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def deadline_calendar(dates: DataFrame) -> DataFrame:
    """How many offers of each crop, state and plan have a deadline on each date, by their latest release.

    Dates stand as published, also impossible ones. A modified or extended date has a row beside the original one.
    """
    names = [f.name for f in layout("A00200").kept]
    names = names[names.index("contract_change_date"):names.index("modified_insured_production_reporting_date") + 1]
    group = ("commodity_year", "state_code", "commodity_code", "insurance_plan_code")
    return (newest_rows(dates).select(*group, F.explode(F.array(*[F.struct(F.lit(n).alias("deadline"), F.col(n).alias("due_date")) for n in names])).alias("date"))
            .select(*group, "date.*").where("due_date IS NOT NULL").groupBy(*group, "deadline", "due_date").agg(F.count("*").alias("offers")))


def rate_composition(factors: DataFrame, rates: DataFrame) -> DataFrame:
    """Each offer's current factors for every coverage level beside its current base rate, if it has one."""
    current = newest_rows(rates).select(OFFER, F.col(RELEASE).alias("rate_release"), "reference_rate", "exponent_value", "fixed_rate", "base_rate")
    return current_coverage_factors(factors).withColumnRenamed(RELEASE, "factor_release").join(current, OFFER, "left")


def rate_changes_by_state(rates: DataFrame) -> DataFrame:
    """How the current rates of each year, crop, plan and state compare with the prior year's.

    An offer's ratio is that of its reference rates, or of its base rates where a reference rate is missing or zero.
    """
    ratio = F.expr("""CASE WHEN reference_rate > 0 AND prior_year_reference_rate > 0 THEN CAST(reference_rate AS double) / CAST(prior_year_reference_rate AS double)
                           WHEN base_rate > 0 AND prior_year_base_rate > 0 THEN CAST(base_rate AS double) / CAST(prior_year_base_rate AS double) END""")
    return newest_rows(rates).select(*PROGRAM, ratio.alias("ratio")).groupBy(*PROGRAM).agg(
        F.count("*").alias("offers"), F.count("ratio").alias("compared"), F.count_if(F.col("ratio") > 1).alias("raised"),
        F.count_if(F.col("ratio") < 1).alias("lowered"), F.percentile("ratio", 0.5).alias("median_ratio"), F.max("ratio").alias("greatest_ratio"))


def standing_at(facts: DataFrame, closings: DataFrame, values: Sequence[str], release: str, changed: str) -> DataFrame:
    """Per offer of ``closings`` (offer, closing): the last release up to that day, its values, and whether the latest release has others."""
    row = F.struct(RELEASE, F.struct(*values).alias("values"))
    found = facts.where(F.col(RELEASE).isNotNull()).join(closings, OFFER).groupBy(OFFER).agg(
        F.max(F.when(F.col(RELEASE) <= F.col("closing"), row)).alias("then"), F.max(row).alias("latest"))
    differs = ~F.expr("then.values <=> latest.values")
    return found.where("then IS NOT NULL").select(OFFER, F.col(f"then.{RELEASE}").alias(release), "then.values.*", differs.alias(changed))


def terms_at_sales_closing(dates: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """The price and base rate that stood published when sales of each offer closed, and whether they changed later.

    Only a closing date of eight digits that is a real day can be compared; otherwise the terms are NULL.
    """
    offers = newest_rows(dates).select(OFFER, "sales_closing_date")
    real = F.col("sales_closing_date").rlike(r"^[0-9]{8}\z") & F.try_to_date("sales_closing_date", "yyyyMMdd").isNotNull()
    closings = offers.where(real).select(OFFER, F.col("sales_closing_date").alias("closing"))
    return (offers.join(standing_at(prices, closings, ["projected_price"], "price_release", "price_changed"), OFFER, "left")
            .join(standing_at(rates, closings, ["reference_rate", "base_rate"], "rate_release", "rate_changed"), OFFER, "left"))
