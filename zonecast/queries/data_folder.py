"""Shared input loaders for the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.locations import Locations
from zonecast.operators.monthly import monthly_scores
from zonecast.operators.scoring import score_market
from zonecast.plans.staging import create_scratch_folder
from zonecast.sources import datasets
from zonecast.sources.tables import read_landed, read_rows, table_location
from zonecast.sources.weights import get_latest_weights


@dataclass(frozen=True)
class DataFolder:
    """A directory of landed tables, each stored as a '<name>.parquet' file or directory."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a raw landed table."""
        return read_landed(self.spark, table_location(self.path, name), name)

    def unchecked(self, name: str) -> DataFrame:
        """Read a table with only the columns present in its files, for a loader to validate."""
        return read_rows(self.spark, table_location(self.path, name))

    def market(self) -> DataFrame:
        """Load the valid market rows, casting their six metrics."""
        return datasets.load_valid_rows(
            self.unchecked("market_metrics"), datasets.MARKET
        )

    def market_with_cards(self) -> DataFrame:
        """Load the valid market rows, casting both the metrics and the listing card columns."""
        return datasets.load_market(self.unchecked("market_metrics"))

    def municipal(self) -> DataFrame:
        """Load the valid municipal declarations."""
        return datasets.load_municipal(self.unchecked("municipal_declarations"))

    def history(self) -> DataFrame:
        """Load the valid historical ROI rows."""
        return datasets.load_history(self.unchecked("historical_roi"))

    def weights(self) -> DataFrame:
        """Load the latest saved city weights."""
        return get_latest_weights(self.table("weight_files"))

    def scores(self) -> DataFrame:
        """Score the market rows with the latest saved weights."""
        return score_market(self.market(), self.municipal(), self.weights())

    def monthly_scores(self) -> DataFrame:
        """Score each market row using the data available as of the end of its month."""
        return monthly_scores(
            self.market(), self.municipal(), self.table("weight_files")
        )

    def trial_locations(self) -> Locations:
        """Return job locations that read from this folder and write to a new scratch folder."""
        return Locations.under(self.path, create_scratch_folder(self.spark, "outputs"))
