"""Boundary tests for each rule, with hand-computed expected values. All rows are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import write_tables
from zonecast.functions.formula import ROI, SIGNALS, WEIGHTS
from zonecast.queries.catalog import QUERIES

JANUARY, FEBRUARY, APRIL = (datetime(2025, month, 1) for month in (1, 2, 4))
ONE_MICROSECOND = timedelta(microseconds=1)
ID_COLUMNS = {
    "market_metrics": "row_id",
    "municipal_declarations": "declaration_id",
    "historical_roi": "history_id",
    "portal_pages": "fetch_id",
}


def make_raw_row(defaults: dict, given: dict) -> dict:
    row = {"city": "C", **defaults, **given}
    return {
        name: str(v) if isinstance(v, int | float) else v for name, v in row.items()
    }


def listing(zone: str = "Z", at: datetime = JANUARY, **given) -> dict:
    demand = {"listing_density": 1, "rental_absorption": 1, "search_volume": 1}
    prices = {"price_psf_current": 100, "price_psf_12m_ago": 100, "rental_yield": 1}
    return make_raw_row({"zone": zone, "scraped_at": at, **demand, **prices}, given)


def work(zone: str = "Z", impact: float = 50, at: datetime = JANUARY, **given) -> dict:
    details = {
        "declaration_type": "Road",
        "announced_date": "2025-01-01",
        "lat": 18,
        "lon": 73,
    }
    return make_raw_row(
        {"zone": zone, "scraped_at": at, "infra_impact_score": impact, **details}, given
    )


def make_history_row(as_of: date = date(2020, 1, 1), **given) -> dict:
    return make_raw_row(
        {"zone": "Z", "as_of": as_of, **dict.fromkeys([*SIGNALS, ROI], 1)}, given
    )


@pytest.fixture
def result(spark, tmp_path):
    """Provide a query runner that returns sorted rows. Input rows get sequential IDs from 0."""

    def run_query(query: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            tables[name] = [
                row | {ID_COLUMNS[name]: row_id} for row_id, row in enumerate(rows)
            ]
        rows = (
            QUERIES[query](spark, write_tables(tmp_path, **tables))
            .select(*columns)
            .collect()
        )
        return sorted(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    return run_query


def test_price_windows_span_days_1_to_180_around_announcement(result):
    prices = {-181: 999, -180: 100, -1: 200, 0: 999, 1: 300, 2: 0, 180: 600, 181: 999}
    market = [
        listing(
            at=JANUARY + timedelta(days=day + 1) - ONE_MICROSECOND,
            price_psf_current=price,
        )
        for day, price in prices.items()
    ]
    declarations = [
        work(impact=50),
        work(impact=70),
        work("Quiet"),
        work(announced_date="soon"),
    ]
    columns = (
        "zone",
        "max_impact",
        "rows_before",
        "rows_after",
        "psf_before",
        "price_ratio",
    )
    assert result(
        "announcement_price_response",
        *columns,
        market_metrics=market,
        municipal_declarations=declarations,
    ) == [("Quiet", 50, 0, 0, None, None), ("Z", 70, 2, 2, 150, 3)]


def test_cross_portal_matches_allow_up_to_three_percent_price_gap_in_same_month(result):
    def make_offer(portal: str, area: int, price: int, at: datetime = JANUARY) -> dict:
        card = {"property_title": "Flat", "area_sqft": area, "price_current": price}
        return listing(at=at, declaration_type=f"Portal {portal} Resale", **card)

    market = [
        make_offer("A", 500, 10_000),
        make_offer("B", 500, 10_300),
        make_offer("B", 500, 9_700),
    ]
    market += [
        make_offer("A", 600, 10_000),
        make_offer("B", 600, 10_301),
        make_offer("B", 600, 9_699),
    ]
    market += [
        make_offer("A", 700, 10_000, FEBRUARY - ONE_MICROSECOND),
        make_offer("B", 700, 10_000, FEBRUARY),
    ]
    market += [make_offer("B", 700, 9_700), make_offer("A", 500, 9_900)]
    actual = result(
        "cross_portal_matches", "a_row_id", "b_row_id", market_metrics=market
    )
    assert actual == [(0, 1), (6, 8), (9, 2)]


def test_spellings_match_within_one_edit_unless_digits_differ(result):
    declared_zones = [
        "Sector 4",
        "Lake View",
        "Lake Viex",
        "Lake Viex",
        "Hill A",
        "Hill B",
    ]
    market_zones = [
        "SECTOR-4\xa0",
        "Sector 5",
        "lakeview",
        "Lake Vie",
        "Lake Vie",
        "Lake Veiw",
    ]
    assert result(
        "zone_spelling_matches",
        *("zone", "matched_zone", "edits", "market_rows"),
        market_metrics=list(map(listing, [*market_zones, "Hill C", "Hill A"])),
        municipal_declarations=list(map(work, declared_zones)),
    ) == [
        ("Hill C", "Hill A", 1, 1),
        ("Lake Vie", "Lake Viex", 1, 2),
        ("SECTOR-4\xa0", "Sector 4", 0, 1),
        ("lakeview", "Lake View", 0, 1),
    ]


def test_clipping_starts_at_101_rows(result):
    # With 101 values, the bounds are the 2nd and 100th. Density has a score weight of 0.35 * 0.30.
    densities = [-500, 0, *[40] * 97, 100, 9000]
    actual = result(
        "clipped_scores",
        *("row_id", "clipped_score", "clipped_signals"),
        market_metrics=[listing(listing_density=density) for density in densities],
        municipal_declarations=[work()],
    )
    assert actual[:3] == [(0, 0, 1), (1, 0, 0), (2, 4.2, 0)]
    assert actual[99:] == [(99, 10.5, 0), (100, 10.5, 1)]


def test_drift_groups_ties_and_counts_only_values_strictly_out_of_range(result):
    actual = result(
        "signal_drift",
        *("signal", "history_mean", "current_mean", "largest_gap", "outside_share"),
        historical_roi=[
            make_history_row(listing_density=density) for density in (1, 2, 2, 3)
        ],
        market_metrics=[listing(listing_density=density) for density in (2, 3, 3, 4)],
        municipal_declarations=[work()],
    )
    assert actual[0] == ("listing_density", 2, 3, 0.5, 0.25)
    assert actual[1] == ("municipal_lead_raw", 1, 50, 1, 1)
    assert actual[3] == ("rental_absorption", 1, 1, 0, 0)


def test_backtest_training_cutoff_is_january_first_two_years_earlier(result):
    def make_quarter(as_of: date, roi_slope: int) -> list[dict]:
        signals = [(0, 0), (0, 1), (1, 0), (1, 1)]
        return [
            make_history_row(
                as_of,
                municipal_lead_raw=m,
                undervaluation_raw=u,
                observed_roi_24m=roi_slope * m,
            )
            for m, u in signals
        ]

    history = make_quarter(date(2020, 1, 1), 1) + make_quarter(date(2020, 1, 2), -9)
    history += make_quarter(date(2021, 12, 31), 1) + make_quarter(date(2022, 1, 1), -1)
    columns = ("test_year", "training_rows", "test_rows", *WEIGHTS)
    columns += ("tuned_correlation", "builtin_correlation")
    (row,) = result("tuning_backtest", *columns, historical_roi=history)
    correlations = (-0.8 / (0.8**2 + 0.1**2) ** 0.5, -0.45 / (0.45**2 + 0.2**2) ** 0.5)
    assert row == pytest.approx((2022, 4, 4, 0.8, 0.1, 0.1, *correlations))


# When only municipal lead varies, the top zone scores 45 and the other 0. South overtakes North via
# a declaration at the exact start of February, and also gains 20 points for its higher yield.
MONTH_BOUNDARY_TABLES = {
    "market_metrics": [
        *(listing(zone, FEBRUARY - ONE_MICROSECOND) for zone in ("North", "South")),
        listing("North", FEBRUARY),
        listing("South", FEBRUARY, rental_yield=2),
        listing("North", APRIL),
    ],
    "municipal_declarations": [
        work("North", 50),
        work("South", 20),
        work("South", 100, FEBRUARY),
    ],
}


def test_tiers_are_compared_with_previous_calendar_month(result):
    columns = ("month_start", "from_tier", "to_tier", "zone_count", "largest_rise")
    assert result("tier_transitions", *columns, **MONTH_BOUNDARY_TABLES) == [
        (JANUARY.date(), "Absent", "Emerging", 1, None),
        (JANUARY.date(), "Absent", "Monitor", 1, None),
        (FEBRUARY.date(), "Emerging", "Monitor", 1, -45),
        (FEBRUARY.date(), "Monitor", "Emerging", 1, 65),
        (APRIL.date(), "Absent", "Monitor", 1, None),
    ]


def test_score_changes_are_split_into_their_components(result):
    assert result("zone_score_changes", "*", **MONTH_BOUNDARY_TABLES) == [
        (FEBRUARY.date(), "C", "North", -45, -45, 0, 0),
        (FEBRUARY.date(), "C", "South", 65, 45, 0, 20),
    ]


def test_reverted_page_does_not_count_as_new_version(result):
    responses = [
        (200, "a"),
        (200, "a"),
        (399, "b"),
        (400, "c"),
        (200, "a"),
        (200, None),
    ]
    pages = [
        {"url": "u", "source_kind": "listing", "http_status": status, "html": html}
        | {"fetched_at": datetime(2025, 1, day)}
        for day, (status, html) in enumerate(responses, 1)
    ]
    actual = result("page_change_rates", "*", portal_pages=pages)
    assert actual == [("listing", "u", 4, 2, 0.5, datetime(2025, 1, 3))]


def test_detects_swapped_coordinates_within_25_km_of_zone(result):
    # A degree of latitude is 111.2 km, so 0.22 degrees are 24.5 km and 0.23 are 25.6 km.
    outliers = [work(lat=73, lon=18.22), work(lat=73, lon=18.23), work(lat=40, lon=40)]
    declarations = [*outliers, *[work()] * 4]
    columns = ("declaration_id", "zone_lat", "zone_lon")
    assert result(
        "swapped_coordinates", *columns, municipal_declarations=declarations
    ) == [(0, 18, 73)]


def test_reverted_revision_is_still_reported(result):
    declarations = [
        work(impact=50, at=APRIL),
        work(impact=80, at=FEBRUARY),
        work(impact=50),
    ]
    declarations += [
        work("Tie", 10),
        work("Tie", 20, announced_date="1/1/25"),
        *[work("Same")] * 2,
    ]
    declarations += [work("Undated", impact, announced_date=None) for impact in (1, 2)]
    columns = ("zone", "first_impact", "last_impact", "lowest_impact", "highest_impact")
    actual = result(
        "declaration_revisions", *columns, municipal_declarations=declarations
    )
    assert actual == [("Tie", 10, 20, 10, 20), ("Z", 50, 50, 50, 80)]


def test_announcement_is_recent_for_364_days(result):
    declarations = [
        work(impact=10, announced_date="2024-04-01"),
        work(impact=60, announced_date="1/1/30"),
    ]
    declarations += [work(impact=99, announced_date="2024-04-02")]
    declarations += [work(impact=40, at=APRIL, announced_date="2024-04-02")]
    actual = result("recent_zone_lead", "*", municipal_declarations=declarations)
    assert actual == [("C", "Z", 2, 1, 50, 10)]
