"""Check approximate and model-based queries against brute-force NumPy references."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from zonecast.functions.formula import COMPONENTS, ROI, SIGNALS
from zonecast.operators.listings import LISTING_KEYS
from zonecast.models.segments import segment_zones
from zonecast.operators.bootstrap import bootstrap_weight_intervals
from zonecast.queries.catalog import QUERIES
from zonecast.sources.datasets import MARKET

ZONE_KEY_COLUMNS = ["city", "zone"]


def load_sql_result(data_dir, name):
    return pd.DataFrame(run_reference_sql(data_dir, name))


def result(spark, data_dir, name):
    return pd.DataFrame(collect_rows(QUERIES[name](spark, data_dir)))


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    market = load_sql_result(data_dir, "market_load").query("price_psf_current > 0")
    months = [timestamp.date().replace(day=1) for timestamp in market.scraped_at]
    groups = market.groupby(["city", months]).price_psf_current.agg(sorted)
    estimates = result(spark, data_dir, "approx_price_quantiles")
    assert len(estimates) == len(groups)
    for row in estimates.itertuples():
        prices = groups[row.city, row.month_start]
        assert row.row_count == len(prices)
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            low_rank = bisect_left(prices, price)
            high_rank = bisect_right(prices, price)
            assert low_rank < high_rank
            assert (
                low_rank / len(prices) <= quantile + 0.01
                and high_rank / len(prices) >= quantile - 0.01
            )


def test_approx_distinct_listings_are_within_tolerance(spark, data_dir):
    sightings = load_sql_result(data_dir, "listing_sightings")
    sightings["listing"] = sightings.groupby(list(LISTING_KEYS)).ngroup()
    by_period = pd.concat(
        sightings.assign(period=p)
        for p in (sightings.month.dt.strftime("%Y-%m"), "all")
    )
    exact_counts = by_period.groupby(["city", "period"]).listing.agg(
        ["size", "nunique"]
    )
    rows = result(spark, data_dir, "approx_distinct_listings").join(
        exact_counts, on=["city", "period"]
    )
    error = (rows.listings - rows["nunique"]).abs()
    assert len(rows) == len(exact_counts) and (rows.sightings == rows["size"]).all()
    assert (error <= np.maximum(0.05 * rows["nunique"], 1)).all()


def reference_spillover(data_dir):
    zones = load_sql_result(data_dir, "zone_positions")[ZONE_KEY_COLUMNS].merge(
        load_sql_result(data_dir, "municipal_lead_means")
    )
    index = {key: position for position, key in enumerate(zip(zones.city, zones.zone))}
    adjacency = -np.eye(len(zones))
    for city, zone, *neighbour in load_sql_result(
        data_dir, "neighbouring_zones"
    ).itertuples(index=False):
        adjacency[index[city, zone], index[tuple(neighbour)]] += 1
    degree = adjacency.sum(axis=1)
    neighbour_weights = (adjacency + np.diag(degree == 0)) / np.maximum(degree, 1)[
        :, None
    ]
    own_lead = zones.municipal_lead_raw
    expected = zones[ZONE_KEY_COLUMNS].assign(
        own_lead=own_lead,
        neighbours=degree.astype(int),
        smoothed_lead=np.linalg.solve(
            2 * np.eye(len(zones)) - neighbour_weights, own_lead
        ),
    )
    return expected.to_dict("records")


def test_spillover_matches_linear_system_solution(spark, data_dir):
    assert_same_rows(
        QUERIES["lead_spillover"](spark, data_dir), reference_spillover(data_dir)
    )


@pytest.mark.parametrize(
    "name", ["lead_spillover", "hotspot_corridors", "nearby_declarations"]
)
def test_neighbour_queries_handle_spatial_skew(spark, tmp_path, name):
    """Most zones are clustered within a few hundred metres; the rest extend outward in a line."""
    rng = np.random.default_rng(0)
    timestamp = datetime(2025, 1, 1)
    coordinates = [*rng.normal((18.5, 73.8), 0.0005, (300, 2))]
    coordinates += [(18.51 + 0.0004 * step**2, 73.8) for step in range(30)]
    zones = [
        {"scraped_at": timestamp, "city": "Pune", "zone": str(n)}
        for n in range(len(coordinates))
    ]
    declarations = [
        zone
        | {"declaration_id": 8 * n + k, "lat": str(lat + k / 1e5), "lon": str(lon)}
        | {"infra_impact_score": str(70 + n % 30 if n else 0)}
        for n, (zone, (lat, lon)) in enumerate(zip(zones, coordinates))
        for k in range(8)
    ]
    metrics = dict.fromkeys(MARKET.numbers, "1")
    weights = '{"default": {"municipal": 1, "demand": 0, "undervaluation": 0}}'
    input_dir = write_tables(
        tmp_path,
        municipal_declarations=declarations,
        market_metrics=[zone | metrics | {"row_id": n} for n, zone in enumerate(zones)],
        weight_files=[
            {"version_id": 1, "saved_at": timestamp, "weights_json": weights}
        ],
    )
    expected = (
        reference_spillover(input_dir)
        if name == "lead_spillover"
        else run_reference_sql(input_dir, name)
    )
    assert_same_rows(QUERIES[name](spark, input_dir), expected)


def test_bootstrap_skips_resamples_too_small_to_tune(spark):
    history = spark.range(4).selectExpr(
        "id AS history_id",
        "'C' AS city",
        *(f"double(id) AS {name}" for name in (*SIGNALS, ROI)),
    )
    # Four Poisson counts of mean 1 sum to four or more in 57% of all draws.
    assert 90 < bootstrap_weight_intervals(history).first().resamples < 135


def test_segmentation_raises_on_non_convergence(spark):
    components = (f"double(id) AS {name}" for name in COMPONENTS)
    zones = spark.range(3).selectExpr("'C' AS city", "id AS zone", *components)
    with pytest.raises(ArithmeticError):
        segment_zones(zones, count=2, settled_share=1.5)


def test_roi_forecast_error_is_within_tolerance_of_least_squares_baseline(
    spark, data_dir
):
    history = (
        load_sql_result(data_dir, "history_load")
        .assign(intercept=1.0)
        .set_index("history_id")
    )
    held_out = history.as_of.isin(sorted(set(history.as_of))[-4:])
    features = history[["intercept", *SIGNALS]]
    baseline = (
        features[held_out]
        @ np.linalg.lstsq(features[~held_out], history[ROI][~held_out])[0]
    )
    forecast = result(spark, data_dir, "roi_forecast").set_index("history_id")
    assert sorted(forecast.index) == sorted(baseline.index)

    def rmse(predicted):
        return np.sqrt(((predicted - history[ROI][held_out]) ** 2).mean(skipna=False))

    assert rmse(forecast.predicted_roi) <= 1.05 * rmse(baseline)


def test_fair_price_error_is_within_tolerance_of_zone_median_baseline(spark, data_dir):
    sightings = load_sql_result(data_dir, "listing_sightings").set_index("row_id")
    offers = sightings.query("price_psf_current > 0")
    held_out = offers.month.isin(sorted(set(offers.month))[-3:])
    training = offers[~held_out]
    test = offers[held_out]

    def median_by(keys):
        return test.join(
            training.groupby(keys).price_psf_current.median().rename("m"), on=keys
        ).m

    def median_relative_error(predicted):
        return (predicted / test.price_psf_current - 1).abs().median()

    baseline = (
        median_by(ZONE_KEY_COLUMNS)
        .fillna(median_by("city"))
        .fillna(training.price_psf_current.median())
    )
    fair_psf = (
        result(spark, data_dir, "listing_fair_prices").set_index("row_id").fair_psf
    )
    assert (
        sorted(fair_psf.index) == sorted(test.index)
        and (np.isfinite(fair_psf) & (fair_psf > 0)).all()
    )
    assert median_relative_error(fair_psf) <= 1.05 * median_relative_error(baseline)


@pytest.mark.parametrize(
    ("name", "table", "key", "label", "prediction"),
    [
        ("roi_forecast", "historical_roi", "history_id", ROI, "predicted_roi"),
        (
            "listing_fair_prices",
            "market_metrics",
            "row_id",
            "price_psf_current",
            "fair_psf",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, name, table, key, label, prediction
):
    before = collect_rows(QUERIES[name](spark, small_dir).select(key, prediction))
    held_out_ids = {row[key] for row in before}
    relabelled = [
        r | {label: "77"} if r[key] in held_out_ids else r
        for r in read_table_rows(small_dir, table)
    ]
    after = QUERIES[name](spark, write_tables(tmp_path, **{table: relabelled}))
    assert_same_rows(after.select(key, prediction), before)


def test_segments_converge_with_inertia_no_worse_than_quantile_bins(spark, data_dir):
    zones = result(spark, data_dir, "zone_segments").sort_values(
        [COMPONENTS[0], *ZONE_KEY_COLUMNS]
    )
    means = (
        load_sql_result(data_dir, "scaled_features")
        .groupby(ZONE_KEY_COLUMNS)[["m", "d", "u"]]
        .mean()
    )
    means = means.set_axis(COMPONENTS, axis=1).reset_index()
    assert_same_rows(
        zones.drop(columns="segment").to_dict("records"), means.to_dict("records")
    )

    points = zones[list(COMPONENTS)].to_numpy()
    centroids = zones.groupby("segment")[list(COMPONENTS)].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), zones.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= sum(
        ((b - b.mean(axis=0)) ** 2).sum() for b in np.array_split(points, 6)
    )
