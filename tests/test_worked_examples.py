"""Tests on small examples whose expected results were calculated independently of this code.

The three tables below are provided sample data. All other test input is synthetic.
"""

from datetime import datetime

import pytest

from tests.support import collect_rows, write_tables
from zonecast.functions.formula import ROI, SCORE, SIGNALS, WEIGHTS
from zonecast.operators.scoring import score_features, score_market, with_projections
from zonecast.operators.tuning import tune_weights
from zonecast.queries.catalog import QUERIES
from zonecast.sources.datasets import MARKET, load_history, load_market, load_municipal
from zonecast.sources.scores import PROJECTION_COLUMNS

IMPACTS = {"A": 88, "B": 67, "C": 92, "D": 73, "E": 61}
# Listing density, current price, price 12 months ago, rental yield, absorption and search volume.
METRICS = {
    "A": (780, 9800, 8700, 3.2, 79, 920),
    "B": (560, 7600, 7100, 3.7, 72, 640),
    "C": (610, 8200, 7300, 3.9, 75, 710),
    "D": (900, 11200, 10300, 2.9, 68, 980),
    "E": (430, 6400, 5900, 4.1, 77, 590),
}
# City, zone, the six signals and ROI.
HISTORY = (
    ("NCR", "A", 78, 700, 73, 860, 0.11, 0.00034, 16.5),
    ("NCR", "B", 62, 540, 69, 640, 0.07, 0.00049, 12.1),
    ("NCR", "C", 84, 640, 76, 730, 0.13, 0.00047, 18.3),
    ("NCR", "D", 70, 840, 66, 910, 0.08, 0.00026, 10.7),
    ("NCR", "E", 58, 420, 74, 560, 0.06, 0.00061, 13.4),
    ("Pune", "P1", 80, 620, 72, 690, 0.10, 0.00041, 15.8),
    ("Pune", "P2", 66, 510, 68, 610, 0.07, 0.00053, 12.4),
    ("Pune", "P3", 88, 760, 78, 820, 0.14, 0.00039, 19.1),
    ("Pune", "P4", 72, 680, 70, 700, 0.09, 0.00044, 14.6),
)
FETCHED_AT = datetime(2026, 1, 1)


@pytest.fixture
def municipal(spark):
    impacts_df = spark.createDataFrame(IMPACTS.items(), ["zone", "infra_impact_score"])
    literal_exprs = (
        "'NCR' city",
        "28.5 lat",
        "77.2 lon",
        "'Road' declaration_type",
        "'' announced_date",
    )
    return load_municipal(impacts_df.selectExpr("*", *literal_exprs))


def create_market_df(spark, metrics):
    rows = [("NCR", zone, *values) for zone, values in metrics.items()]
    return load_market(spark.createDataFrame(rows, ["city", "zone", *MARKET.numbers]))


def test_scores_sample_zones_with_built_in_weights(spark, municipal):
    scores_df = with_projections(
        score_market(create_market_df(spark, METRICS), municipal)
    )
    assert sorted(
        scores_df.select("zone", SCORE, "hotspot_tier", *PROJECTION_COLUMNS).collect()
    ) == [
        ("A", 73.71, "High-Growth", 85.50, 91.40, 97.30, 103.19),
        ("B", 28.50, "Monitor", 33.06, 35.34, 37.62, 39.90),
        ("C", 74.70, "High-Growth", 86.65, 92.63, 98.60, 104.58),
        ("D", 38.26, "Emerging", 44.38, 47.44, 50.50, 53.56),
        ("E", 29.93, "Monitor", 34.72, 37.11, 39.51, 41.90),
    ]


def test_scores_sample_zones_with_tuned_weights(spark, municipal):
    history_df = load_history(
        spark.createDataFrame(HISTORY, ["city", "zone", *SIGNALS, ROI])
    )
    weights_df = tune_weights(history_df)
    assert sorted(
        weights_df.selectExpr("city", *WEIGHTS, "round(correlation, 6)").collect()
    ) == [
        ("NCR", 0.20, 0.45, 0.35, 0.970388),
        ("Pune", 0.40, 0.50, 0.10, 0.999764),
        ("default", 0.45, 0.35, 0.20, None),
    ]
    scores_df = score_market(
        create_market_df(spark, METRICS), municipal, weights_df
    ).select("zone", SCORE)
    assert dict(scores_df.collect()) == {
        "A": 63.44,
        "B": 34.86,
        "C": 63.46,
        "D": 34.54,
        "E": 47.77,
    }


def test_precomputed_features_cover_score_range_and_support_custom_horizons(spark):
    features_df = spark.createDataFrame(
        [
            ("Low", 10, 100, 60, 300, 0.01, 0.0002),
            ("Middle", 50, 200, 70, 500, 0.03, 0.0004),
            ("High", 100, 300, 80, 800, 0.06, 0.0007),
        ],
        ["city", *SIGNALS],
    )
    scores_df = with_projections(score_features(features_df), horizons=(12, 60))
    assert scores_df.select(
        SCORE, "hotspot_tier", "projection_12m", "projection_60m"
    ).collect() == [
        (0.0, "Monitor", 0.0, 0.0),
        (44.1, "Emerging", 47.63, 61.74),
        (100.0, "High-Growth", 108.0, 140.0),
    ]
    weights_df = spark.createDataFrame([("Middle", 0.0, 0.0, 1.0)], ["city", *WEIGHTS])
    weighted_scores_df = score_features(features_df, weights_df).select("city", SCORE)
    assert dict(weighted_scores_df.collect()) == {
        "Low": 0.0,
        "Middle": 40.0,
        "High": 100.0,
    }


def test_min_span_ignores_rounding_error_in_constant_price_ratio(spark, municipal):
    metrics = {
        str(price): (1, price, price * 0.92, 0, 68, 1) for price in range(5000, 5040)
    }

    def compute_max_score(min_span):
        scores_df = score_market(
            create_market_df(spark, metrics), municipal, min_span=min_span
        )
        return max(row[SCORE] for row in scores_df.collect())

    assert (compute_max_score(0), compute_max_score(1e-12)) == (5.25, 0)


def extract_single_record(spark, folder, source_kind, html):
    fetch_metadata = {
        "fetch_id": 1,
        "url": "u",
        "fetched_at": FETCHED_AT,
        "http_status": 200,
    }
    input_dir = write_tables(
        folder,
        portal_pages=[fetch_metadata | {"source_kind": source_kind, "html": html}],
    )
    (record,) = collect_rows(QUERIES[f"{source_kind}_records"](spark, input_dir))
    return record


def test_parses_portal_a_listing_card(spark, tmp_path):
    html = """<h1>Properties (2,709)</h1><article><a href="/towers-pdpid-1">Banyan Towers</a>
        <p>SUPER AREA 3200 sqft <b>₹9.85 Cr</b> ₹30,781 per sqft</p></article>"""
    expected = {
        "zone": "Banyan Towers",
        "listing_density": 2709,
        "price_current": 98_500_000,
        "price_psf_current": 30781,
        "price_psf_12m_ago": 28318.52,
        "rental_yield": 1.36,
        "rental_absorption": 68,
        "declaration_type": "Portal A New Property",
    }
    record = extract_single_record(spark, tmp_path, "portal_a", html)
    assert {name: record[name] for name in expected} == pytest.approx(expected)


def test_parses_portal_b_listing_card(spark, tmp_path):
    html = """<h1>882+ Apartments</h1><li><a href="/1">Apartment in Lake Road, Delhi</a>
        Ready to Move ₹1.25 Cr ₹12,500 per sqft</li>"""
    expected = {
        "zone": "Lake Road",
        "listing_density": 882,
        "area_sqft": 1300,
        "price_psf_current": 12500,
        "price_psf_12m_ago": 11375,
        "rental_yield": 3.99,
        "rental_absorption": 82,
        "declaration_type": "Portal B Ready to Move",
    }
    record = extract_single_record(spark, tmp_path, "portal_b", html)
    assert {name: record[name] for name in expected} == pytest.approx(expected)


def test_notice_zone_falls_back_to_url_filename(spark, tmp_path):
    url = "https://delhi.example/files/new_limits-of-wards.pdf"
    page_texts = (
        "Issued 3/11/2023. Drainage along the Ward 12 metro",
        "latitude: 28.7 longitude=77.1",
    )
    pages = [
        {"url": url, "fetched_at": FETCHED_AT, "page_no": page_no, "page_text": text}
        for page_no, text in enumerate(page_texts, 1)
    ]
    records_df = QUERIES["notice_records"](
        spark, write_tables(tmp_path, notice_pages=pages)
    )
    assert records_df.drop("source_url", "fetched_at").collect() == [
        ("Delhi NCR", "New Limits Of Wards", 28.7, 77.1, "Metro", "3/11/2023", 95.0)
    ]
