"""Workspaces are refreshed independently, and a failed workspace keeps its previous outputs."""

import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pandas as pd

from tests.by_hand import ExpectedExtraction, parse_csv_records
from tests.examples import HISTORY_CSV, config, fetch, build_rate_table_html
from tests.support import (
    assert_same_rows,
    collect_rows,
    snapshot_files,
    read_csv_rows,
    read_table_rows,
    write_tables,
)
from zonecast.extraction.ingest import RECORD_KEYS
from zonecast.functions.cells import NULL_TOKENS
from zonecast.functions.formula import SCORE, WEIGHTS
from zonecast.jobs.locations import Locations
from zonecast.jobs.workspaces import run_workspace_refresh
from zonecast.queries.catalog import QUERIES
from zonecast.sources.datasets import HISTORY


def reference_scores(
    declarations: list[dict], listings: list[dict], weights: dict
) -> list[dict]:
    def clean_records(records: list[dict]) -> pd.DataFrame:
        df = pd.DataFrame(records)
        df["city"] = df.city.mask(df.city.isin(NULL_TOKENS), "default")
        return df[~df.zone.isin(NULL_TOKENS)]

    def min_max_scale(values: pd.Series) -> pd.Series:
        span = values.max() - values.min()
        return (
            (values - values.min()) / span
            if span > 1e-12 * values.abs().max()
            else 0 * values
        )

    def safe_divide(numerator: pd.Series, denominator: pd.Series) -> pd.Series:
        return (numerator / denominator).where(denominator != 0, 0)

    declarations, df = clean_records(declarations), clean_records(listings)
    if (df := df[df.city.isin(declarations.city)].copy()).empty:
        return []
    zone_means = declarations.groupby(["city", "zone"]).infra_impact_score.mean()
    city_means = declarations.groupby("city").infra_impact_score.mean()
    df["lead"] = [
        zone_means.get((row.city, row.zone), city_means[row.city])
        for row in df.itertuples()
    ]
    default_weights = weights.get("default", (0.45, 0.35, 0.2))
    df[list(WEIGHTS)] = [weights.get(city, default_weights) for city in df.city]
    price = df.price_psf_current
    prior_price = df.price_psf_12m_ago
    demand = 0.3 * min_max_scale(df.listing_density) + 0.3 * min_max_scale(
        df.rental_absorption
    )
    demand += 0.25 * min_max_scale(df.search_volume)
    demand += 0.15 * min_max_scale(safe_divide(price - prior_price, prior_price))
    weighted_sum = df.w_municipal * min_max_scale(df.lead) + df.w_demand * demand
    weighted_sum += df.w_undervaluation * min_max_scale(
        safe_divide(df.rental_yield, price)
    )
    df[SCORE] = (100 * weighted_sum).round(2)
    return df[[*RECORD_KEYS, *WEIGHTS, SCORE]].to_dict("records")


def test_workspaces_are_refreshed_independently(spark, data_dir):
    extraction = ExpectedExtraction(data_dir)
    weights = defaultdict(dict)
    declarations = defaultdict(list)
    listings = defaultdict(list)
    header_checks = defaultdict(list)
    for record in extraction.ingested("municipal", "municipal_pdf"):
        declarations[record["workspace_id"]].append(record)
    for record in extraction.ingested("listing", "portal_a", "portal_b"):
        listings[record["workspace_id"]].append(record)
    for file in read_table_rows(data_dir, "csv_files"):
        if file["folder"] == file["dataset"] == "historical":
            header, _ = parse_csv_records(file["csv_text"])
            header_checks[file["workspace_id"]].append(
                set(HISTORY.required) <= set(header)
            )
    for row in collect_rows(QUERIES["workspace_weight_tuning"](spark, data_dir)):
        weights[row["workspace_id"]][row["city"]] = tuple(row[name] for name in WEIGHTS)

    expected = []
    for workspace in declarations.keys() & listings.keys():
        if any(header_checks.get(workspace, [True])):
            expected += reference_scores(
                declarations[workspace], listings[workspace], weights[workspace]
            )
    actual_df = QUERIES["workspace_refresh_runs"](spark, data_dir)
    assert_same_rows(actual_df.select(*RECORD_KEYS, *WEIGHTS, SCORE), expected)


def test_failed_workspaces_keep_previous_outputs(spark, tmp_path):
    # Synthetic data. The city on the 'far' page has no matching declaration.
    unmatched_html = build_rate_table_html(1).replace(
        "<table>", "<table><th>zone</th><th>city</th>"
    )
    pages = [
        fetch(1, "municipal", build_rate_table_html(2)),
        fetch(2, "listing", build_rate_table_html(2)),
    ]

    def run_refresh(
        run_name: str, listing_urls: dict[int, str], histories: dict[int, str]
    ) -> Locations:
        file_metadata = {"folder": "historical", "dataset": "historical"}
        input_dir = write_tables(
            tmp_path / run_name,
            portal_pages=[*pages, fetch(3, "listing", unmatched_html, "far")],
            source_configs=[
                config(workspace, municipal=["municipal"], listing=[url])
                for workspace, url in listing_urls.items()
            ],
            csv_files=[
                {
                    "file_id": workspace,
                    "workspace_id": workspace,
                    "csv_text": text,
                    **file_metadata,
                }
                for workspace, text in histories.items()
            ],
        )
        locations = replace(
            Locations.under(input_dir, str(tmp_path)), workspace_refresh=str(output_dir)
        )
        run_workspace_refresh(spark, locations)
        return locations

    def snapshot_outputs(workspace: int) -> list[dict]:
        return [
            snapshot_files(output_dir / name / f"workspace_id={workspace}")
            for name in output_names
        ]

    output_dir = tmp_path / "stored"
    output_names = ("weights", "scores")
    run_refresh(
        "first",
        dict.fromkeys(range(4), "listing"),
        dict.fromkeys(range(3), HISTORY_CSV),
    )
    before = [snapshot_outputs(1), snapshot_outputs(2)]
    listing_urls = {0: "listing", 1: "never fetched", 2: "listing", 3: "far"}
    reports = run_refresh(
        "second", listing_urls, {0: HISTORY_CSV, 1: HISTORY_CSV, 2: "city"}
    ).reports

    assert [snapshot_outputs(1), snapshot_outputs(2)] == before and all(
        map(all, before)
    )
    failed = sorted(spark.read.parquet(f"{reports}/failed_workspaces").collect())
    assert failed == [(1, "no_market"), (2, "history_rejected")]
    row_counts = sorted(
        spark.read.parquet(f"{reports}/workspace_scored_rows").collect()
    )
    assert row_counts == [
        (n, len(read_csv_rows(output_dir / "scores" / f"workspace_id={n}")))
        for n in (0, 3)
    ]
    assert row_counts == [(0, 2), (3, 0)]
    (weights_file,) = Path(output_dir, "weights", "workspace_id=0").glob("part-*")
    assert json.loads(weights_file.read_text())["default"]["municipal"] == 0.8
    market_counts = (
        spark.read.parquet(str(output_dir / "market")).groupBy("workspace_id").count()
    )
    assert sorted(market_counts.collect()) == [(0, 2), (1, 2), (2, 2), (3, 1)]


def test_small_workspace_refresh_is_idempotent_and_writes_one_file_per_output(
    spark, tmp_path
):
    history = {"folder": "historical", "dataset": "historical", "csv_text": HISTORY_CSV}
    input_dir = write_tables(
        tmp_path / "data",
        portal_pages=[
            fetch(1, "municipal", build_rate_table_html(9)),
            fetch(2, "listing", build_rate_table_html(9)),
        ],
        source_configs=[
            config(n, municipal=["municipal"], listing=["listing"]) for n in range(3)
        ],
        csv_files=[{"file_id": n, "workspace_id": n, **history} for n in range(3)],
    )
    locations = Locations.under(input_dir, str(tmp_path))
    output_dir = Path(locations.workspace_refresh)
    run_workspace_refresh(spark, locations)
    first_snapshot = snapshot_files(output_dir)
    assert sorted(path.parent for path in first_snapshot) == [
        output_dir / output / f"workspace_id={n}"
        for output in ("market", "municipal", "scores", "weights")
        for n in range(3)
    ]
    run_workspace_refresh(spark, locations)
    assert snapshot_files(output_dir) == first_snapshot
