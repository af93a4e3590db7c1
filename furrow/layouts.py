"""The record-layout registry of the Actuarial Data Master (ADM).

Every ADM record file is a header line followed by pipe-separated rows whose
fields are bound to columns by position. A layout names the target table, the
ordered fields with their database types, the conflict key and the per-table
column policy. This module is the single source of that knowledge: typing,
validation, deduplication and merging all read it.

Field specs are written as text, one comma-separated entry per field in file
order, using the notation of the published table definitions:

* ``name short``          smallint (years), read through the numeric prefix
* ``name dec(p,s)``       decimal(p, s), read through the numeric prefix
* ``name str(n)``         text of at most n characters
* a trailing ``!``        NOT NULL
* ``[name]``              read from the file and then dropped
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # 'str', 'short', 'dec' or 'drop'
    length: int | None = None
    precision: int | None = None
    scale: int | None = None
    not_null: bool = False
    position: int = 0  # 0-based position in the line

    @property
    def dropped(self) -> bool:
        return self.kind == "drop"

    @property
    def numeric(self) -> bool:
        return self.kind in ("short", "dec")

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "short":
            return T.ShortType()
        if self.kind == "dec":
            return T.DecimalType(self.precision, self.scale)
        return T.StringType()


_SPEC = re.compile(
    r"^(?:\[(?P<dropped>\w+)\]|(?P<name>\w+)\s+(?P<kind>short|dec\((?P<p>\d+),(?P<s>\d+)\)|str\((?P<n>\d+)\))(?P<nn>!)?)$"
)


def parse_fields(spec: str) -> tuple[Field, ...]:
    out = []
    for pos, raw in enumerate(p.strip() for p in spec.split(",") if p.strip()):
        m = _SPEC.match(re.sub(r"\s+", " ", raw.replace("( ", "(")))
        if m is None:
            # decimals are written dec(p,s); the comma inside was split above
            raise ValueError(f"bad field spec: {raw!r}")
        if m.group("dropped"):
            out.append(Field(m.group("dropped"), "drop", position=pos))
            continue
        kind = m.group("kind")
        if kind == "short":
            f = Field(m.group("name"), "short", not_null=bool(m.group("nn")), position=pos)
        elif kind.startswith("dec"):
            f = Field(m.group("name"), "dec", precision=int(m.group("p")), scale=int(m.group("s")),
                      not_null=bool(m.group("nn")), position=pos)
        else:
            f = Field(m.group("name"), "str", length=int(m.group("n")), not_null=bool(m.group("nn")),
                      position=pos)
        out.append(f)
    return tuple(out)


def _split_spec(spec: str) -> str:
    # protect the comma of dec(p,s) so that the spec can be split on commas
    return re.sub(r"dec\((\d+),(\d+)\)", r"dec(\1;\2)", spec)


@dataclass(frozen=True)
class Layout:
    code: str
    table: str
    spec: str
    key: tuple[str, ...]
    phase: int
    adds_source_file: bool = False
    empty_string_keys: tuple[str, ...] = ()
    null_safe_key: bool = True
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        raw = _split_spec(self.spec)
        parts = [p.strip().replace(";", ",") for p in raw.split(",") if p.strip()]
        return parse_fields_list(parts)

    @property
    def field_count(self) -> int:
        return len(self.fields)

    @property
    def kept(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if not f.dropped)

    @property
    def kept_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.kept)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def dependents(self) -> tuple[str, ...]:
        return tuple(n for n in self.kept_names if n not in self.key)

    @property
    def output_columns(self) -> tuple[str, ...]:
        cols = self.kept_names
        return cols + (("source_file",) if self.adds_source_file else ())


def parse_fields_list(parts: list[str]) -> tuple[Field, ...]:
    out = []
    for pos, raw in enumerate(parts):
        m = _SPEC.match(re.sub(r"\s+", " ", raw))
        if m is None:
            raise ValueError(f"bad field spec: {raw!r}")
        if m.group("dropped"):
            out.append(Field(m.group("dropped"), "drop", position=pos))
        elif m.group("kind") == "short":
            out.append(Field(m.group("name"), "short", not_null=bool(m.group("nn")), position=pos))
        elif m.group("kind").startswith("dec"):
            out.append(Field(m.group("name"), "dec", precision=int(m.group("p")), scale=int(m.group("s")),
                             not_null=bool(m.group("nn")), position=pos))
        else:
            out.append(Field(m.group("name"), "str", length=int(m.group("n")),
                             not_null=bool(m.group("nn")), position=pos))
    return tuple(out)


_HEAD = "[record_type_code], [record_category_code], "
_LOOKUP_TAIL = ", [last_released_date], [released_date], [deleted_date]"
_OFFER = "adm_insurance_offer_id"
_RY = "reinsurance_year"

# The 25 registered record types: code, target table, fields in file order, conflict key,
# load phase (1 lookups and reference tables, 2 core offer data), whether rows carry
# source_file, and the key columns that keep '' instead of NULL when blank.
LAYOUTS: tuple[Layout, ...] = (
    Layout("A00520", "states",
           _HEAD + "reinsurance_year short, state_code str(2)!, state_name str(100), state_abbreviation str(10), "
           "regional_office_code str(2), regional_office_name str(50)" + _LOOKUP_TAIL,
           ("state_code",), 1),
    Layout("A00440", "counties",
           _HEAD + "reinsurance_year short, state_code str(2)!, county_code str(3)!, county_name str(100)"
           + _LOOKUP_TAIL,
           ("state_code", "county_code"), 1),
    Layout("A00420", "commodities",
           _HEAD + "reinsurance_year short, commodity_year short!, commodity_code str(4)!, commodity_name str(50), "
           "commodity_abbreviation str(10), annual_planting_code str(1)" + _LOOKUP_TAIL,
           ("commodity_code", "commodity_year"), 1),
    Layout("A00460", "insurance_plans",
           _HEAD + "reinsurance_year short, plan_code str(2)!, plan_name str(200), plan_abbreviation str(20)"
           + _LOOKUP_TAIL,
           ("plan_code",), 1),
    Layout("A00510", "practice_types",
           _HEAD + "reinsurance_year short, commodity_code str(4)!, practice_code str(3)!, practice_name str(100), "
           "practice_abbreviation str(20)" + _LOOKUP_TAIL,
           ("commodity_code", "practice_code"), 1),
    Layout("A00540", "type_codes",
           _HEAD + "reinsurance_year short, commodity_code str(4)!, type_code str(3)!, type_name str(100), "
           "type_abbreviation str(20)" + _LOOKUP_TAIL,
           ("commodity_code", "type_code"), 1),
    Layout("A00410", "classes",
           _HEAD + "reinsurance_year short, class_code str(3)!, class_name str(50), class_abbreviation str(20)"
           + _LOOKUP_TAIL,
           ("class_code",), 1),
    Layout("A00430", "commodity_types",
           _HEAD + "reinsurance_year short, commodity_type_code str(3)!, commodity_type_name str(50), "
           "commodity_type_abbreviation str(20)" + _LOOKUP_TAIL,
           ("commodity_type_code",), 1),
    Layout("A00470", "intended_uses",
           _HEAD + "reinsurance_year short, intended_use_code str(3)!, intended_use_name str(50), "
           "intended_use_abbreviation str(20)" + _LOOKUP_TAIL,
           ("intended_use_code",), 1),
    Layout("A00490", "irrigation_practices",
           _HEAD + "reinsurance_year short, irrigation_practice_code str(3)!, irrigation_practice_name str(50), "
           "irrigation_practice_abbreviation str(20)" + _LOOKUP_TAIL,
           ("irrigation_practice_code",), 1),
    Layout("A00450", "cropping_practices",
           _HEAD + "reinsurance_year short, cropping_practice_code str(3)!, cropping_practice_name str(50), "
           "cropping_practice_abbreviation str(20)" + _LOOKUP_TAIL,
           ("cropping_practice_code",), 1),
    Layout("A00500", "organic_practices",
           _HEAD + "reinsurance_year short, organic_practice_code str(3)!, organic_practice_name str(50), "
           "organic_practice_abbreviation str(20)" + _LOOKUP_TAIL,
           ("organic_practice_code",), 1),
    Layout("A00480", "intervals",
           _HEAD + "reinsurance_year short!, interval_code str(3)!, interval_name str(100), "
           "interval_abbreviation str(20), interval_start_date str(8), interval_end_date str(8)" + _LOOKUP_TAIL,
           (_RY, "interval_code"), 1),
    Layout("A00530", "sub_classes",
           _HEAD + "reinsurance_year short!, sub_class_code str(3)!, sub_class_name str(100), "
           "sub_class_abbreviation str(20)" + _LOOKUP_TAIL,
           (_RY, "sub_class_code"), 1),
    Layout("A00070", "subsidy_percents",
           _HEAD + "reinsurance_year short, commodity_code str(4), unit_structure_code str(2), "
           "insurance_plan_code str(2), coverage_level_percent dec(4,2), coverage_type_code str(1), "
           "deductible_amount dec(12,4), endorsement_length_code str(3), endorsement_length_count dec(5,0), "
           "insurance_option_code str(2), range_type_code str(3), range_low_value dec(12,4), "
           "range_high_value dec(12,4), subsidy_percent dec(5,3), [last_released_date], released_date str(8), "
           "deleted_date str(8)",
           (_RY, "commodity_code", "unit_structure_code", "insurance_plan_code", "coverage_level_percent",
            "coverage_type_code", "insurance_option_code"), 1,
           empty_string_keys=("commodity_code", "insurance_option_code")),
    Layout("A00030", "insurance_offers",
           _HEAD + "adm_insurance_offer_id str(20)!, reinsurance_year short, commodity_year short, "
           "commodity_code str(4), insurance_plan_code str(2), state_code str(2), county_code str(3), "
           "type_code str(3), practice_code str(3), wa_number str(9), commodity_type_code str(3), "
           "class_code str(3), sub_class_code str(3), intended_use_code str(3), irrigation_practice_code str(3), "
           "cropping_practice_code str(3), organic_practice_code str(3), interval_code str(3), "
           "unit_of_measure_abbreviation str(5), program_type_code str(1), beta_id str(10), quality_id str(10), "
           "unit_discount_id str(10), historical_yield_trend_id str(10), draw_id str(10), "
           "optional_unit_allowed_flag str(1), basic_unit_allowed_flag str(1), enterprise_unit_allowed_flag str(1), "
           "whole_farm_unit_allowed_flag str(1), type_practice_use_code str(1), private_508h_flag str(1), "
           "hip_rate_id str(10), pace_date_id str(10), pace_rate_id str(10), [last_released_date], "
           "released_date str(8), deleted_date str(8), filing_date str(8)",
           (_OFFER,), 2, adds_source_file=True),
    Layout("A00810", "adm_prices",
           _HEAD + "adm_insurance_offer_id str(20), reinsurance_year short, commodity_year short, "
           "commodity_code str(4), insurance_plan_code str(2), state_code str(2), county_code str(3), "
           "sub_county_code str(10), crush_district_number str(10), type_code str(3), practice_code str(3), "
           "insurance_option_code str(2), range_class_code str(3), coverage_level_percent str(10), "
           "wa_number str(9), commodity_type_code str(3), class_code str(3), sub_class_code str(3), "
           "intended_use_code str(3), irrigation_practice_code str(3), cropping_practice_code str(3), "
           "organic_practice_code str(3), interval_code str(3), catastrophic_price dec(12,4), "
           "established_price dec(12,4), additional_price dec(12,4), season_average_price dec(12,4), "
           "contract_price_code str(10), maximum_contract_price dec(12,4), maximum_over_price_election dec(12,4), "
           "maximum_contract_price_factor dec(12,4), county_base_value dec(12,4), projected_price dec(12,4), "
           "harvest_price dec(12,4), price_volatility_factor dec(12,4), allowable_cost_price dec(12,4), "
           "maximum_protection_per_acre dec(12,4), catastrophic_dollar_amount dec(12,4), "
           "reference_maximum_dollar_amount dec(12,4), density_low_quantity dec(12,4), "
           "density_high_quantity dec(12,4), age_low_count dec(12,4), age_high_count dec(12,4), "
           "minimum_dollar_amount dec(12,4), maximum_dollar_amount dec(12,4), "
           "harvest_revenue_option_factor dec(12,4), sucrose_factor dec(12,4), survival_percent dec(12,4), "
           "minimum_acre_percent dec(12,4), maximum_acre_percent dec(12,4), additional_value_price dec(12,4), "
           "maximum_additional_value_price dec(12,4), certified_seed_price dec(12,4), "
           "hybrid_seed_option_price dec(12,4), fixed_coverage_amount dec(12,4), growth_stage_code str(10), "
           "growth_stage_factor dec(12,4), expected_revenue_factor dec(12,4), "
           "expected_county_landing_adjustment_factor dec(12,4), minimum_value_price dec(12,4), "
           "harvest_cost_amount dec(12,4), post_production_cost_amount dec(12,4), fresh_fruit_factor dec(12,4), "
           "expected_margin_amount dec(12,4), final_margin_amount dec(12,4), expected_index_value dec(12,4), "
           "final_index_value dec(12,4), expected_revenue_amount dec(12,4), final_revenue_amount dec(12,4), "
           "average_index_value dec(12,4), maximum_over_established_price dec(12,4), "
           "harvest_cost_amount_hand dec(12,4), harvest_cost_amount_machine dec(12,4), "
           "harvest_price_released_date str(8), base_weight dec(12,4), projected_price_adjustment_factor dec(12,4), "
           "harvest_price_adjustment_factor dec(12,4), price_factor dec(12,4), [last_released_date], "
           "released_date str(8), deleted_date str(8), filing_date str(8)",
           (_OFFER, "released_date"), 2, adds_source_file=True),
    Layout("A00200", "adm_dates",
           _HEAD + "adm_insurance_offer_id str(20), reinsurance_year short, commodity_year short, "
           "commodity_code str(4), insurance_plan_code str(2), state_code str(2), county_code str(3), "
           "sub_county_code str(10), type_code str(3), practice_code str(3), insurance_option_code str(2), "
           "wa_number str(9), commodity_type_code str(3), class_code str(3), sub_class_code str(3), "
           "intended_use_code str(3), irrigation_practice_code str(3), cropping_practice_code str(3), "
           "organic_practice_code str(3), interval_code str(3), contract_change_date str(8), "
           "sales_closing_date str(8), modified_sales_closing_date str(8), extended_sales_closing_date str(8), "
           "earliest_planting_date str(8), final_planting_date str(8), extended_final_planting_date str(8), "
           "acreage_reporting_date str(8), modified_acreage_reporting_date str(8), end_of_insurance_date str(8), "
           "cancellation_date str(8), modified_cancellation_date str(8), termination_date str(8), "
           "premium_billing_date str(8), production_reporting_date str(8), "
           "modified_production_reporting_date str(8), end_of_late_planting_period_date str(8), "
           "sales_period_begin_date str(8), sales_period_end_date str(8), insurance_attachment_date str(8), "
           "commodity_reporting_date str(8), modified_commodity_reporting_date str(8), "
           "insured_production_reporting_date str(8), modified_insured_production_reporting_date str(8), "
           "[last_released_date], released_date str(8), deleted_date str(8), filing_date str(8)",
           (_OFFER, "released_date"), 2, adds_source_file=True),
    Layout("A01010", "base_rates",
           _HEAD + "adm_insurance_offer_id str(20), reinsurance_year short, commodity_year short, "
           "commodity_code str(4), insurance_plan_code str(2), state_code str(2), county_code str(3), "
           "sub_county_code str(10), type_code str(3), practice_code str(3), range_class_code str(3), "
           "coverage_level_percent dec(4,2), wa_number str(9), commodity_type_code str(3), class_code str(3), "
           "sub_class_code str(3), intended_use_code str(3), irrigation_practice_code str(3), "
           "cropping_practice_code str(3), organic_practice_code str(3), interval_code str(3), "
           "county_yield dec(8,2), density_low_quantity dec(7,0), density_high_quantity dec(7,0), "
           "reference_amount dec(8,2), reference_amount_code str(1), reference_rate dec(6,4), "
           "exponent_value dec(7,3), fixed_rate dec(6,4), prior_year_reference_amount dec(8,2), "
           "prior_year_reference_rate dec(6,4), prior_year_exponent_value dec(7,3), prior_year_fixed_rate dec(6,4), "
           "base_rate dec(11,4), prior_year_base_rate dec(11,4), [last_released_date], released_date str(8), "
           "deleted_date str(8), filing_date str(8)",
           (_OFFER, "released_date"), 2, adds_source_file=True),
    Layout("A01100", "yields",
           _HEAD + "adm_insurance_offer_id str(20), reinsurance_year short, commodity_year short, "
           "commodity_code str(4), insurance_plan_code str(2), state_code str(2), county_code str(3), "
           "sub_county_code str(10), type_code str(3), practice_code str(3), transitional_amount_code str(1), "
           "leaf_year str(4), characteristic_code str(10), density_low_quantity dec(7,0), "
           "density_high_quantity dec(7,0), prior_commodity_year str(4), wa_number str(9), wa_land_id str(10), "
           "commodity_type_code str(3), class_code str(3), sub_class_code str(3), intended_use_code str(3), "
           "irrigation_practice_code str(3), cropping_practice_code str(3), organic_practice_code str(3), "
           "interval_code str(3), transitional_amount dec(10,2), prior_transitional_amount dec(10,2), "
           "characteristic_name str(50), last_reported_leaf_year str(4), "
           "transitional_amount_uom_abbreviation str(5), [last_released_date], released_date str(8), "
           "deleted_date str(8), filing_date str(8)",
           (_OFFER, "transitional_amount_code", "leaf_year", "released_date"), 2, adds_source_file=True,
           empty_string_keys=("transitional_amount_code", "leaf_year")),
    Layout("A01115", "historical_yield_trend",
           _HEAD + "reinsurance_year short!, historical_yield_trend_id str(10)!, yield_year short!, "
           "yield_amount dec(12,4), trended_yield_amount dec(12,4), detrended_yield_amount dec(12,4), "
           "area_data_source_id str(10), production_area_id str(10)" + _LOOKUP_TAIL,
           (_RY, "historical_yield_trend_id", "yield_year"), 2, adds_source_file=True),
    Layout("A01120", "area_data_sources",
           _HEAD + "reinsurance_year short!, area_data_source_id str(10)!, commodity_code str(4), "
           "commodity_type_code str(3), class_code str(3), sub_class_code str(3), intended_use_code str(3), "
           "irrigation_practice_code str(3), cropping_practice_code str(3), organic_practice_code str(3), "
           "interval_code str(3), area_basis_code str(3), area_source_code str(3), index_value_code str(3), "
           "yield_conversion_factor str(20), rate_method_code str(3)" + _LOOKUP_TAIL,
           (_RY, "area_data_source_id"), 1, adds_source_file=True),
    Layout("A01125", "production_areas",
           _HEAD + "reinsurance_year short!, production_area_id str(10)!, state_code str(2), county_code str(3), "
           "production_area_state_code str(2), production_area_county_code str(3)" + _LOOKUP_TAIL,
           (_RY, "production_area_id", "state_code", "county_code", "production_area_state_code",
            "production_area_county_code"), 1, adds_source_file=True),
    Layout("A01040", "coverage_level_differential",
           _HEAD + "adm_insurance_offer_id str(20)!, reinsurance_year short, commodity_year short, "
           "commodity_code str(4), insurance_plan_code str(3), state_code str(2), county_code str(3), "
           "sub_county_code str(3), type_code str(3), practice_code str(3), insurance_option_code str(3), "
           "coverage_level_percent dec(5,4)!, coverage_type_code str(2)!, wa_number str(10), wa_land_id str(20), "
           "commodity_type_code str(3), class_code str(3), sub_class_code str(3), intended_use_code str(3), "
           "irrigation_practice_code str(3), cropping_practice_code str(3), organic_practice_code str(3), "
           "interval_code str(3), rate_differential_factor dec(12,9), unit_residual_factor dec(12,4), "
           "enterprise_unit_residual_factor dec(12,4), whole_farm_unit_residual_factor dec(12,4), "
           "prior_year_rate_differential_factor dec(12,9), prior_year_unit_residual_factor dec(12,4), "
           "prior_year_enterprise_unit_residual_factor dec(12,4), "
           "prior_year_whole_farm_unit_residual_factor dec(12,4), cat_residual_factor dec(12,4), "
           "prior_cat_residual_factor dec(12,4), [last_released_date], released_date str(8), "
           "deleted_date str(8), filing_date str(8)",
           (_OFFER, "coverage_level_percent", "coverage_type_code", "released_date"), 2, adds_source_file=True),
    Layout("A01090", "unit_discount",
           _HEAD + "reinsurance_year short!, unit_discount_id str(20)!, coverage_level_percent dec(5,4), "
           "area_low_quantity dec(15,2), area_high_quantity dec(15,2), intercept_coefficient dec(15,9), "
           "total_unit_size_coefficient dec(15,9), average_county_base_rate_coefficient dec(15,9), "
           "type_coefficient dec(15,9), practice_coefficient dec(15,9), commodity_type_coefficient dec(15,9), "
           "class_coefficient dec(15,9), sub_class_coefficient dec(15,9), intended_use_coefficient dec(15,9), "
           "irrigation_practice_coefficient dec(15,9), cropping_practice_coefficient dec(15,9), "
           "organic_practice_coefficient dec(15,9), interval_coefficient dec(15,9), "
           "standard_deviation_quantity dec(15,9), optional_unit_discount_factor dec(8,4), "
           "basic_unit_discount_factor dec(8,4), enterprise_unit_discount_factor dec(8,4), "
           "area_description str(100)" + _LOOKUP_TAIL,
           (_RY, "unit_discount_id", "coverage_level_percent", "area_low_quantity", "area_high_quantity"), 1),
)

BY_CODE: dict[str, Layout] = {lay.code: lay for lay in LAYOUTS}
BY_TABLE: dict[str, Layout] = {lay.table: lay for lay in LAYOUTS}

# The record type of a file is the first 'A' followed by five digits in its name.
RECORD_TYPE_PATTERN = r"A\d{5}"


def layout(code_or_table: str) -> Layout:
    if code_or_table in BY_CODE:
        return BY_CODE[code_or_table]
    return BY_TABLE[code_or_table]


def registry_rows() -> list[tuple[str, str, int]]:
    """(record_type, target_table, phase) for every registered type."""
    return [(lay.code, lay.table, lay.phase) for lay in LAYOUTS]
