"""Validate and cast the three scoring inputs: declarations, market rows and return history.

The loaders accept batch or streaming DataFrames with string columns, as read from CSV, or already
typed columns. Unknown columns pass through. Names are never trimmed or case-folded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    first,
    isnull,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import NumericType

from zonecast.functions.cells import date_cell, decimal_cell, finite_or_null, text_cell
from zonecast.functions.formula import DEFAULT_CITY, ROI, SIGNALS
from zonecast.functions.text import join_matching_names
from zonecast.plans.staging import quote_identifier, with_columns_once


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that its dataset requires."""


@dataclass(frozen=True)
class Dataset:
    """An input dataset definition. A row is valid if its zone and all `numbers` are non-null."""

    name: str
    record_id: str
    numbers: tuple[str, ...]
    other_required: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The required column names, sorted."""
        return sorted(("zone", *self.numbers, *self.other_required))


MUNICIPAL = Dataset(
    "municipal",
    "declaration_id",
    numbers=("lat", "lon", "infra_impact_score"),
    other_required=("declaration_type", "announced_date"),
)
MARKET = Dataset(
    "market",
    "row_id",
    numbers=(
        "listing_density",
        "price_psf_current",
        "price_psf_12m_ago",
        "rental_yield",
        "rental_absorption",
        "search_volume",
    ),
)
HISTORY = Dataset(
    "historical", "history_id", numbers=(*SIGNALS, ROI), other_required=("city",)
)
DATASETS = (MUNICIPAL, MARKET, HISTORY)


def _string_cast_sql(raw: DataFrame, name: str) -> str:
    return f"string({name if name in raw.columns else 'NULL'})"


def _text(raw: DataFrame, name: str) -> Column:
    return text_cell(_string_cast_sql(raw, name))


def _parse_number(raw: DataFrame, name: str) -> Column:
    if name in raw.columns and isinstance(raw.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    return decimal_cell(_string_cast_sql(raw, name))


def _cast_numeric_columns(raw: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Cast columns to finite doubles. Parsing dominates scan cost, so it is evaluated only once."""
    parsed_df = with_columns_once(
        raw, {name: _parse_number(raw, name) for name in col_names}
    )
    return parsed_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in col_names}
    )


def require_columns(raw: DataFrame, dataset: Dataset) -> None:
    """Raise `MissingColumnsError` listing the required columns that are missing, if any."""
    missing_cols = [name for name in dataset.required if name not in raw.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"The {dataset.name} data lacks required columns: {', '.join(missing_cols)}"
        )


def parse_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return all rows with the city defaulted and the zone and required numbers parsed or null."""
    require_columns(raw, dataset)
    city = coalesce(_text(raw, "city"), lit(DEFAULT_CITY))
    with_keys_df = raw.withColumns({"city": city, "zone": _text(raw, "zone")})
    return _cast_numeric_columns(with_keys_df, dataset.numbers)


def is_complete(dataset: Dataset) -> Column:
    """Check whether a row from `parse_rows` has a zone and all required numeric values."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("zone", *dataset.numbers))
    )


def load_valid_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the complete rows from `parse_rows`, which is all that scoring and tuning need."""
    return parse_rows(raw, dataset).filter(is_complete(dataset))


def load_market(raw: DataFrame) -> DataFrame:
    """Load valid market rows, cast the listing card fields and derive `portal`."""
    label = _text(raw, "declaration_type")
    portal = when(label.startswith("Portal A"), "A").when(
        label.startswith("Portal B"), "B"
    )
    return _cast_numeric_columns(
        load_valid_rows(raw, MARKET), ("area_sqft", "price_current")
    ).withColumns(
        {
            "property_title": _text(raw, "property_title"),
            "property_status": _text(raw, "property_status"),
            "transaction_type": _text(raw, "transaction_type"),
            "declaration_type": label,
            "source_url": _text(raw, "source_url"),
            "portal": portal,
        }
    )


def load_municipal(raw: DataFrame) -> DataFrame:
    """Load valid declarations. Rows with an unparsable date are kept, with a null date."""
    return load_valid_rows(raw, MUNICIPAL).withColumns(
        {
            "declaration_type": _text(raw, "declaration_type"),
            "announced_date": date_cell(_string_cast_sql(raw, "announced_date")),
            "source_url": _text(raw, "source_url"),
        }
    )


def load_history(raw: DataFrame) -> DataFrame:
    """Load valid history rows, each with six signals and the subsequent return."""
    return load_valid_rows(raw, HISTORY)


def find_rejected_records(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per rejected record with its occurrence count, invalid columns and raw values."""
    require_columns(raw, dataset)
    checked_cols = ("zone", *dataset.numbers)
    with_raw_df = raw.withColumns(
        {f"_raw_{name}": F.col(name) for name in checked_cols}
    )
    parsed_df = _cast_numeric_columns(
        with_raw_df.withColumn("zone", _text(raw, "zone")), dataset.numbers
    )
    is_missing = {
        name: _text(parsed_df, f"_raw_{name}").isNull() for name in checked_cols
    }
    is_unparsable = {name: isnull(name) & ~is_missing[name] for name in dataset.numbers}
    raw_cols = (
        F.col(f"_raw_{name}" if name in checked_cols else quote_identifier(name))
        for name in raw.columns
    )
    detail_cols = {
        "missing_columns": join_matching_names(is_missing),
        "unparsable_columns": join_matching_names(is_unparsable),
        "raw_cells": map_from_arrays(
            lit(raw.columns), array(*(col.cast("string") for col in raw_cols))
        ),
    }
    return (
        parsed_df.filter(~is_complete(dataset))
        .groupBy(
            lit(dataset.name).alias("dataset"),
            F.col(dataset.record_id).alias("record_id"),
        )
        .agg(
            count("*").alias("copies"),
            *(first(col).alias(name) for name, col in detail_cols.items()),
        )
    )
