"""Input and output paths for the jobs."""

from dataclasses import dataclass

from zonecast.sources.tables import table_location


@dataclass(frozen=True)
class Locations:
    """Spark-compatible paths or URIs. Override individual fields with `dataclasses.replace`."""

    # Landing tables. The configs may also be a single '.json' file, and the next three '.csv' files.
    source_configs: str
    sample_municipal: str
    sample_market: str
    history: str
    portal_pages: str
    notice_files: str
    notice_pages: str
    csv_files: str
    weight_versions: str

    # Job outputs. The first two are written as CSV if their paths end in '.csv'.
    ingested_municipal: str
    ingested_market: str
    weights: str
    scores: str
    score_summary: str
    dashboard: str
    monthly_scores: str
    workspace_scores: str
    workspace_weights: str
    workspace_refresh: str
    merged: str
    streams: str
    models: str
    predictions: str
    reports: str

    @classmethod
    def under(cls, data_dir: str, output_dir: str) -> "Locations":
        """Build the default layout: landing tables in `data_dir` and outputs in `output_dir`."""
        return cls(
            source_configs=table_location(data_dir, "source_configs"),
            sample_municipal=table_location(data_dir, "municipal_declarations"),
            sample_market=table_location(data_dir, "market_metrics"),
            history=table_location(data_dir, "historical_roi"),
            portal_pages=table_location(data_dir, "portal_pages"),
            notice_files=table_location(data_dir, "notice_files"),
            notice_pages=table_location(data_dir, "notice_pages"),
            csv_files=table_location(data_dir, "csv_files"),
            weight_versions=table_location(data_dir, "weight_files"),
            ingested_municipal=f"{output_dir}/ingested/municipal",
            ingested_market=f"{output_dir}/ingested/market",
            weights=f"{output_dir}/weights.json",
            scores=f"{output_dir}/scores.csv",
            score_summary=f"{output_dir}/score_summary",
            dashboard=f"{output_dir}/dashboard",
            monthly_scores=f"{output_dir}/monthly_scores",
            workspace_scores=f"{output_dir}/workspaces/scores",
            workspace_weights=f"{output_dir}/workspaces/weights",
            workspace_refresh=f"{output_dir}/workspaces/refreshed",
            merged=f"{output_dir}/merged",
            streams=f"{output_dir}/streams",
            models=f"{output_dir}/models",
            predictions=f"{output_dir}/predictions",
            reports=f"{output_dir}/reports",
        )
