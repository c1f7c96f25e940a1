"""Tests for batch job inputs, persisted outputs and error handling on a small example dataset."""

import csv
import json
import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.examples import HISTORY_CSV, MARKET_CSV, MUNICIPAL_CSV
from tests.support import (
    assert_same_rows,
    largest_task_share,
    pick,
    collect_rows,
    count_shuffled_rows,
    snapshot_files,
    run_reference_sql,
    read_csv_rows,
    read_table_rows,
    write_tables,
)
from zonecast import cli
from zonecast.functions.formula import COMPONENTS, ROI, SCORE, WEIGHTS
from zonecast.jobs import ingestion, training, workspaces
from zonecast.jobs.dashboard import build_dashboard
from zonecast.jobs.ingestion import (
    EmptyDatasetError,
    UnfinishedWriteError,
    run_ingestion,
)
from zonecast.jobs.locations import Locations
from zonecast.jobs.reporting import run_quarantine
from zonecast.jobs.scoring import (
    run_backfill,
    run_monthly_refresh,
    run_scoring,
    run_tuning,
)
from zonecast.plans.lookup import Lookup
from zonecast.queries.catalog import QUERIES
from zonecast.queries.data_folder import DataFolder
from zonecast.sources.datasets import (
    MARKET,
    MissingColumnsError,
    load_market,
    load_municipal,
)
from zonecast.sources.scores import SCORE_COLUMNS, read_scores, write_scores
from zonecast.sources.tables import read_rows, table_location
from zonecast.sources.weights import parse_weights, read_weights, save_weights

BUILT_IN_SCORES = {"North": 80.0, "East": 57.5, "South": 20.0}
TUNED_SCORES = {"North": 90.0, "East": 63.33, "South": 10.0}


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


@pytest.fixture
def example(tmp_path) -> Locations:
    return replace(
        Locations.under(str(tmp_path / "data"), str(tmp_path / "out")),
        sample_municipal=write(tmp_path / "municipal.csv", MUNICIPAL_CSV),
        sample_market=write(tmp_path / "market.csv", MARKET_CSV),
        history=write(tmp_path / "history.csv", HISTORY_CSV),
    )


@pytest.fixture
def awkward(awkward_dir, tmp_path) -> Locations:
    return Locations.under(awkward_dir, str(tmp_path / "out"))


def collect_scores_by_zone(scores_df) -> dict[str, float]:
    return {row["zone"]: row[SCORE] for row in collect_rows(scores_df)}


def test_scoring_writes_ranked_scores(spark, example):
    assert collect_scores_by_zone(run_scoring(spark, example)) == BUILT_IN_SCORES
    north, east, south = read_csv_rows(example.scores)
    assert tuple(north) == SCORE_COLUMNS and len(SCORE_COLUMNS) == 19
    tiers = [row["hotspot_tier"] for row in (north, east, south)]
    assert (
        tiers == ["High-Growth", "Emerging", "Monitor"] and north["city"] == "default"
    )
    assert (north["projection_24m"], north["projection_60m"]) == ("92.8", "112.0")
    assert (east["municipal_lead_raw"], east["lat"], east["lon"]) == (
        "80.0",
        "10.0",
        "70.0",
    )


def test_summary_contains_all_scored_rows(spark, awkward):
    scores = collect_rows(run_scoring(spark, awkward))
    summary_df = spark.read.parquet(awkward.score_summary)
    assert len(scores) > 20
    assert_same_rows(summary_df, pick(scores, ["city", "zone", SCORE, "hotspot_tier"]))


@pytest.mark.parametrize("note", ['"a, ""b"""', '5" pipe', '"two\nlines"'])
def test_single_csv_file_is_cast_across_multiple_tasks(spark, tmp_path, settings, note):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    header = ",".join(["zone", *MARKET.numbers, "note"])
    text = "".join(
        [f"{header}\n", *(f"Z{n},{n},1,1,1,1,1,{note}\n" for n in range(2000))]
    )
    market_df = load_market(read_rows(spark, write(tmp_path / "large.csv", text)))
    assert largest_task_share(market_df) < 0.3
    ((expected_note,),) = csv.reader([note])
    assert sorted(market_df.select("listing_density", "note").collect()) == [
        (n, expected_note) for n in range(2000)
    ]


@pytest.mark.parametrize("last_cell", ["x", '"x\r\ny"'])
def test_duplicate_csv_headers_resolve_to_first_exact_match(spark, tmp_path, last_cell):
    header = ",".join(
        ["\ufeffzone", "City", "zone", "city", "", *MARKET.numbers, "city"]
    )
    text = f"{header}\r\nNorth,Wrong,Wrong,Pune,,1,1,1,1,1,1,{last_cell}\r\n"
    market_df = load_market(read_rows(spark, write(tmp_path / "twice.csv", text)))
    assert market_df.select("city", "zone").collect() == [("Pune", "North")]


def test_ingested_tables_round_trip_through_csv(spark, awkward_dir, tmp_path):
    configs = read_table_rows(awkward_dir, "source_configs")
    city = ' "Pu\\"né,\r\n\r\n '
    configs[0]["config_json"] = configs[0]["config_json"].replace(
        '"Pune"', json.dumps(city)
    )
    raw_tables = {
        name: read_table_rows(awkward_dir, name)
        for name in ("portal_pages", "notice_pages")
    }
    input_dir = write_tables(tmp_path / "data", source_configs=configs, **raw_tables)
    parquet_locations = Locations.under(input_dir, str(tmp_path))
    csv_locations = replace(
        parquet_locations,
        ingested_municipal=f"{tmp_path}/works.csv",
        ingested_market=f"{tmp_path}/market.csv",
    )
    expected = collect_rows(run_scoring(spark, parquet_locations, ingest=True))
    assert city in {row["city"] for row in expected}
    assert_same_rows(run_scoring(spark, csv_locations, ingest=True), expected)

    handoff_df = QUERIES["ingested_csv_handoff"](spark, input_dir)
    for name, load in (("municipal", load_municipal), ("market", load_market)):
        stored_df = load(
            spark.read.parquet(getattr(parquet_locations, f"ingested_{name}"))
        ).drop("portal")
        dataset_df = handoff_df.where(col("dataset") == name).select(*stored_df.columns)
        assert dataset_df.dtypes == stored_df.dtypes
        assert_same_rows(dataset_df, collect_rows(stored_df), tolerance=0)


def test_tuned_weights_are_saved_and_reused(spark, example):
    assert (
        collect_scores_by_zone(run_scoring(spark, example, tune=True)) == TUNED_SCORES
    )
    assert json.loads(Path(example.weights).read_text()) == {
        "default": {"municipal": 0.8, "demand": 0.1, "undervaluation": 0.1}
    }
    assert collect_scores_by_zone(run_scoring(spark, example)) == TUNED_SCORES


def test_tuning_respects_step_and_min_rows(spark, example):
    def tune_default_weights(**options):
        run_tuning(spark, example, **options)
        return read_weights(spark, example.weights).select(*WEIGHTS).collect()

    assert tune_default_weights(step=0.3) == [pytest.approx((0.7, 0.1, 0.2))]
    assert tune_default_weights(min_rows=5) == [pytest.approx((0.45, 0.35, 0.2))]


def test_saved_weights_round_trip(spark, awkward):
    tuned_weights = collect_rows(run_tuning(spark, awkward))
    assert_same_rows(
        read_weights(spark, awkward.weights), pick(tuned_weights, ["city", *WEIGHTS])
    )


@pytest.mark.parametrize("cities", [0, 1, 500])
def test_weights_from_multiple_partitions_are_saved_as_one_json_object(
    spark, tmp_path, cities
):
    cities_df = spark.range(0, cities, 1, 7).selectExpr(
        "concat('\"{', id, '},') AS city"
    )
    save_weights(
        cities_df.withColumns(dict.fromkeys(WEIGHTS, lit(0.5))),
        str(tmp_path / "w.json"),
    )
    city_weights = {"municipal": 0.5, "demand": 0.5, "undervaluation": 0.5}
    expected = {f'"{{{n}}},': city_weights for n in range(cities)}
    assert json.loads((tmp_path / "w.json").read_text()) == expected


def test_scoring_uses_manual_weights_when_history_is_missing(spark, example, tmp_path):
    write(
        Path(example.weights),
        '{"default": {"municipal": 0, "demand": 0, "undervaluation": 7}}',
    )
    scores_df = run_scoring(
        spark, replace(example, history=str(tmp_path / "none")), tune=True
    )
    assert collect_scores_by_zone(scores_df) == {
        "North": 0.0,
        "East": 50.0,
        "South": 100.0,
    }


def test_inputs_fall_back_to_sample_data_independently(spark, example, tmp_path):
    swapped_csv = MUNICIPAL_CSV.replace("North", "South").replace("South,8", "North,8")
    locations = replace(
        example, ingested_municipal=write(tmp_path / "ingested.csv", swapped_csv)
    )
    assert collect_scores_by_zone(run_scoring(spark, locations)) == {
        "North": 35.0,
        "East": 57.5,
        "South": 65.0,
    }


@pytest.mark.parametrize(
    ("field", "text", "named"),
    [
        ("sample_municipal", MUNICIPAL_CSV.replace("zone,lat", "Zone,y"), "lat, zone"),
        (
            "sample_market",
            MARKET_CSV.replace("rental_", ""),
            "rental_absorption, rental_yield",
        ),
        ("history", HISTORY_CSV.replace("city,zone", "town,zone"), "city"),
    ],
)
def test_missing_columns_are_reported_before_any_write(
    spark, example, tmp_path, field, text, named
):
    locations = replace(example, **{field: write(tmp_path / "broken.csv", text)})
    with pytest.raises(MissingColumnsError, match=f"columns: {named}$"):
        run_scoring(spark, locations, tune=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("query", "table", "needs_city"),
    [
        ("market_load", "market_metrics", False),
        ("municipal_load", "municipal_declarations", False),
        ("history_load", "historical_roi", True),
    ],
)
def test_load_queries_validate_required_columns(
    spark, awkward_dir, tmp_path, query, table, needs_city
):
    def load_without_columns(*columns):
        arrow_table = pq.read_table(table_location(awkward_dir, table)).drop_columns(
            list(columns)
        )
        pq.write_table(arrow_table, table_location(str(tmp_path), table))
        return QUERIES[query](spark, str(tmp_path))

    with pytest.raises(
        MissingColumnsError, match=": city, zone$" if needs_city else ": zone$"
    ):
        load_without_columns("zone", "city")
    if not needs_city:
        assert {row.city for row in load_without_columns("city").collect()} == {
            "default"
        }


def test_stored_scores_preserve_special_characters_and_sort_order(
    spark, awkward, as_if_large
):
    scores = pick(collect_rows(run_scoring(spark, awkward)), SCORE_COLUMNS)
    assert any(row["hotspot_tier"] is None for row in scores)
    assert_same_rows(read_scores(spark, awkward.scores), scores, tolerance=0)
    sort_keys = [
        (row["city"], -float(row[SCORE]), row["zone"])
        for row in read_csv_rows(awkward.scores)
    ]
    assert sort_keys == sorted(
        (row["city"], -row[SCORE], row["zone"]) for row in scores
    )


def test_names_with_special_characters_round_trip(spark, example):
    names = [
        " ",
        "\t",
        '"',
        '""',
        "\\",
        '\\"',
        "a\rb",
        "a\r",
        "\n",
        "#",
        "\0",
        "\ufeffa",
        ",",
        "'",
    ]
    scores_df = run_scoring(spark, example).withColumn("city", explode(lit(names)))
    scores_df = scores_df.withColumn("zone", col("city"))
    write_scores(scores_df, example.scores)
    assert_same_rows(
        read_scores(spark, example.scores), collect_rows(scores_df), tolerance=0
    )
    assert {row["zone"] for row in read_csv_rows(example.scores)} == set(names)


def test_dashboard_runs_scoring_only_when_no_scores_are_stored(spark, example):
    assert (
        collect_scores_by_zone(build_dashboard(spark, example).top) == BUILT_IN_SCORES
    )
    run_tuning(spark, example)
    dashboard = build_dashboard(spark, example, top=2)
    assert collect_scores_by_zone(dashboard.top) == {"North": 80.0, "East": 57.5}
    assert dashboard.centre.first() == pytest.approx((29 / 3, 209 / 3))
    marker_df = dashboard.ranking.where("place = 2").select(
        "radius", "color_r", "color_g", "color_b"
    )
    assert marker_df.first() == (3737.5, 146, 76, 70)


def test_dashboard_ranks_every_row(spark, data_dir, tmp_path):
    scores = run_reference_sql(data_dir, "score_run")
    tiebreak_columns = [
        "city",
        "zone",
        "listing_density",
        "rental_absorption",
        "search_volume",
    ]
    tiebreak_columns += ["undervaluation_raw", "pricing_velocity"]
    scores.sort(key=lambda row: (-row[SCORE], *map(row.get, tiebreak_columns)))
    for rank, row in enumerate(scores, 1):
        red = int(255 * (row[SCORE] / 100))
        green = int(180 * (1 - row[SCORE] / 100))
        row.update(
            place=rank, radius=row[SCORE] * 65, color_r=red, color_g=green, color_b=70
        )
    dashboard = build_dashboard(spark, Locations.under(data_dir, str(tmp_path)))
    assert_same_rows(dashboard.ranking, pick(scores, dashboard.ranking.columns))
    assert_same_rows(dashboard.detail, pick(scores, ["place", *SCORE_COLUMNS]))


@pytest.fixture
def query_outputs(monkeypatch, awkward) -> Locations:
    """Redirect query outputs to locations that the test can inspect."""
    monkeypatch.setattr(DataFolder, "trial_locations", lambda _: awkward)
    return awkward


def test_dashboard_query_writes_centre_and_top_five(spark, awkward_dir, query_outputs):
    ranking_pdf = (
        QUERIES["dashboard_run"](spark, awkward_dir).toPandas().sort_values("place")
    )
    centre_df, top_df = (
        spark.read.parquet(f"{query_outputs.dashboard}/{name}")
        for name in ("centre", "top")
    )
    assert centre_df.collect() == [
        pytest.approx((ranking_pdf.lat.mean(), ranking_pdf.lon.mean()))
    ]
    assert [(row.place, row[SCORE]) for row in top_df.collect()] == list(
        zip(range(1, 6), ranking_pdf[SCORE])
    )


def test_rejected_market_files_are_reported(spark, tmp_path, query_outputs):
    csv_texts = [
        MARKET_CSV,
        MARKET_CSV.replace("zone", "Zone").replace("rental_yield", "yield"),
    ]
    file_metadata = {"workspace_id": 7, "folder": "sample", "dataset": "market"}
    rows = [
        file_metadata | {"file_id": file_id, "csv_text": text}
        for file_id, text in enumerate(csv_texts)
    ]
    input_dir = write_tables(tmp_path / "data", csv_files=rows)
    QUERIES["csv_market_rows"](spark, input_dir)
    rejected_df = spark.read.parquet(f"{query_outputs.reports}/rejected_market_files")
    assert rejected_df.collect() == [(1, 7, "sample", "market", "rental_yield, zone")]
    QUERIES["csv_input_choice"](spark, input_dir)
    unused_df = spark.read.parquet(f"{query_outputs.reports}/unused_input_files")
    assert unused_df.collect() == [(1, 7, "sample", "market", 0)]


def test_training_jobs_write_all_predictions_and_error_metrics(
    spark, small_dir, tmp_path
):
    locations = Locations.under(small_dir, str(tmp_path))

    def run_and_verify_predictions(job, name: str):
        returned_rows = collect_rows(job(spark, locations))
        stored_df = spark.read.parquet(f"{locations.predictions}/{name}")
        assert len(returned_rows) > 20
        assert_same_rows(stored_df, returned_rows)
        return stored_df.toPandas()

    def read_error_metric(name: str):
        return pytest.approx(
            spark.read.parquet(f"{locations.reports}/{name}").first().error
        )

    roi_pdf = run_and_verify_predictions(training.run_roi_forecast, "roi_forecast")
    squared_errors = (roi_pdf.predicted_roi - roi_pdf[ROI]) ** 2
    assert squared_errors.mean() ** 0.5 == read_error_metric("roi_forecast_rmse")
    prices_pdf = run_and_verify_predictions(training.run_fair_prices, "fair_prices")
    relative_errors = (prices_pdf.fair_psf / prices_pdf.price_psf_current - 1).abs()
    assert relative_errors.quantile(0.5, "lower") == read_error_metric(
        "fair_price_median_error"
    )
    segments = run_and_verify_predictions(
        training.run_segmentation, "zone_segments"
    ).groupby("segment")
    profiles_pdf = (
        segments[list(COMPONENTS)].mean().assign(zones=segments.size()).reset_index()
    )
    stored_profiles_df = spark.read.parquet(f"{locations.models}/zone_segments")
    assert_same_rows(stored_profiles_df, profiles_pdf.to_dict("records"))


def test_ingestion_requires_source_configs(spark, example):
    with pytest.raises(FileNotFoundError, match="source configs"):
        run_ingestion(spark, example)


def test_refresh_recovers_from_corrupt_state_and_preserves_outputs_on_failure(
    spark, awkward, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "zonecast")
    scored_count = run_monthly_refresh(spark, awkward).count()
    assert (
        f"{scored_count} rows scored" in caplog.text
        and "Invalid configs: 6" in caplog.text
    )
    initial_scores = read_csv_rows(awkward.scores)

    write(Path(awkward.ingested_market, "part-half-written.parquet"), "cut off")
    write(Path(awkward.weights), '{"default": {"municipal": 99}}')
    run_monthly_refresh(spark, awkward)
    assert_same_rows(read_csv_rows(awkward.scores), initial_scores)

    snapshot = snapshot_files(tmp_path / "out")
    config_path = write(
        tmp_path / "config.json", '{"municipal_urls": ["https://site.example/0"]}'
    )
    with pytest.raises(EmptyDatasetError, match="gave no market records"):
        run_monthly_refresh(spark, replace(awkward, source_configs=config_path))
    assert snapshot_files(tmp_path / "out") == snapshot


def test_refresh_does_not_fall_back_to_existing_weights(spark, awkward, tmp_path):
    write(
        Path(awkward.weights),
        '{"default": {"municipal": 1, "demand": 0, "undervaluation": 0}}',
    )
    snapshot = snapshot_files(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="No historical data"):
        run_monthly_refresh(spark, replace(awkward, history=str(tmp_path / "none")))
    assert snapshot_files(tmp_path / "out") == snapshot


def test_scoring_rejects_interrupted_ingestion(spark, awkward, monkeypatch):
    def interrupt_market_write(df, location):
        if location == awkward.ingested_market:
            raise InterruptedError
        df.write.parquet(location)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "write_rows", interrupt_market_write)
        run_ingestion(spark, awkward)
    with pytest.raises(UnfinishedWriteError):
        run_scoring(spark, awkward)
    assert not Path(awkward.scores).exists()
    assert run_scoring(spark, awkward, ingest=True).count()


def test_scoring_rejects_folder_without_success_marker(spark, example, tmp_path):
    write(tmp_path / "half.csv" / "part-0.csv", MARKET_CSV)
    with pytest.raises(UnfinishedWriteError):
        run_scoring(spark, replace(example, ingested_market=str(tmp_path / "half.csv")))


def test_backfill_overwrites_only_the_requested_month_partition(spark, awkward):
    all_scores = collect_rows(run_backfill(spark, awkward))
    snapshot = snapshot_files(Path(awkward.monthly_scores))
    assert_same_rows(run_backfill(spark, awkward, date(2024, 2, 17)), all_scores)
    changed_paths = (
        snapshot.keys() ^ snapshot_files(Path(awkward.monthly_scores)).keys()
    )
    assert {path.parent.name for path in changed_paths} == {"month_start=2024-02-01"}


def test_quarantine_accounts_for_every_dropped_row(spark, data_dir, tmp_path):
    rejected_rows = collect_rows(
        run_quarantine(spark, Locations.under(data_dir, str(tmp_path)))
    )
    for dataset, table, load_query in (
        ("market", "market_metrics", "market_load"),
        ("municipal", "municipal_declarations", "municipal_load"),
        ("historical", "historical_roi", "history_load"),
    ):
        rejected_count = sum(
            row["copies"] for row in rejected_rows if row["dataset"] == dataset
        )
        assert rejected_count + len(run_reference_sql(data_dir, load_query)) == len(
            read_table_rows(data_dir, table)
        )
    assert all(
        row["missing_columns"] or row["unparsable_columns"] for row in rejected_rows
    )


def test_quarantine_distinguishes_missing_from_unparsable_values(spark, tmp_path):
    row = {
        "declaration_id": 7,
        "zone": "NA",
        "lat": "",
        "lon": " ",
        "infra_impact_score": "1e999",
    }
    input_dir = write_tables(tmp_path, municipal_declarations=[row, row])
    (rejected_row,) = run_quarantine(
        spark, Locations.under(input_dir, str(tmp_path))
    ).collect()
    assert rejected_row[:5] == (
        "municipal",
        7,
        2,
        "lat, zone",
        "infra_impact_score, lon",
    )
    assert rejected_row.raw_cells["infra_impact_score"] == "1e999"


def test_workspace_jobs_write_separate_outputs_and_report_invalid_inputs(
    spark, tmp_path
):
    def set_up_workspaces(*files):
        columns = ("workspace_id", "folder", "dataset", "csv_text", "file_id")
        rows = [
            dict(zip(columns, (*file, file_id))) for file_id, file in enumerate(files)
        ]
        return Locations.under(
            write_tables(tmp_path / "data", csv_files=rows), str(tmp_path)
        )

    def generate_required_files(workspace_id):
        yield workspace_id, "sample", "municipal", MUNICIPAL_CSV
        yield workspace_id, "sample", "market", MARKET_CSV

    workspaces.run_workspace_scoring(
        spark, set_up_workspaces(*generate_required_files(9))
    )
    locations = set_up_workspaces(
        *generate_required_files(1),
        *generate_required_files(2),
        (2, "ingested", "market", MARKET_CSV.replace("zone", "area")),
        (1, "historical", "historical", HISTORY_CSV),
        (3, "historical", "historical", HISTORY_CSV.replace("zone", "area")),
        (1, "historical", "historical", HISTORY_CSV.replace(",15", ",-15")),
    )
    workspaces.run_workspace_scoring(spark, locations)
    (partition_dir,) = Path(locations.workspace_scores).glob("workspace_id=*")
    assert partition_dir.name == "workspace_id=1"
    assert [row["zone"] for row in read_csv_rows(partition_dir)] == list(
        BUILT_IN_SCORES
    )
    assert sorted(
        spark.read.parquet(f"{locations.reports}/workspaces_not_ready").collect()
    ) == [
        (2, "market file lacks zone"),
        (3, "no municipal file; no market file"),
    ]

    workspaces.run_workspace_tuning(spark, locations)
    weights_df = parse_weights(
        spark.read.parquet(locations.workspace_weights), ["workspace_id"]
    )
    assert weights_df.collect() == [(1, "default", 0.8, 0.1, 0.1)]
    rejected_df = spark.read.parquet(f"{locations.reports}/rejected_history_files")
    assert rejected_df.select("workspace_id", "missing_columns").collect() == [
        (3, "zone")
    ]
    unused_df = spark.read.parquet(f"{locations.reports}/unused_history_files")
    assert unused_df.select("file_id", "chosen_file_id").collect() == [(7, 5)]


def test_workspace_files_are_never_shuffled(spark, tmp_path, as_if_large):
    rows = [
        {"file_id": n, "dataset": "market", "csv_text": MARKET_CSV} for n in range(500)
    ]
    files_df = spark.read.parquet(
        table_location(write_tables(tmp_path, csv_files=rows), "csv_files")
    )
    selected_files = Lookup(spark.range(0, 500, 10).toDF("file_id"), ["file_id"])
    records_df = workspaces.parse_selected_files(files_df, selected_files, MARKET)
    assert (
        count_shuffled_rows(records_df, "csv_text") == 0 and records_df.count() == 150
    )


def test_cli_runs_scoring_and_reports_errors(spark, example, tmp_path, capsys):
    command = [
        "score",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        "--tune",
    ]
    with pytest.raises(SystemExit, match="1"):
        cli.main(command)
    assert "No municipal data" in capsys.readouterr().err

    inputs = ("sample_municipal", "sample_market", "history")
    cli.main([*command, *(f"--at={name}={getattr(example, name)}" for name in inputs)])
    assert "|default|North|90.0|High-Growth|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_cli_lists_queries_and_writes_results(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["query", "map_centres", "--data", awkward_dir, "--output", str(tmp_path)])
    stored_df = spark.read.parquet(str(tmp_path / "queries" / "map_centres"))
    assert_same_rows(stored_df, run_reference_sql(awkward_dir, "map_centres"))


@pytest.mark.parametrize(
    ("command", "message"),
    [(["merge", "tier_history"], "No data at"), (["decode-pdfs"], "the single file")],
)
def test_cli_reports_invalid_locations(
    spark, awkward_dir, tmp_path, capsys, command, message
):
    with pytest.raises(SystemExit, match="1"):
        cli.main([*command, "--data", awkward_dir, "--output", str(tmp_path)])
    assert message in capsys.readouterr().err
