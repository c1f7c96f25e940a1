"""Read and write the published scores: CSV with a header, sorted by city and descending score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from zonecast.functions.formula import HORIZON_MONTHS, SCORE, SIGNALS, WEIGHTS
from zonecast.plans.ordered import sort_with_skew_handling
from zonecast.sources import files
from zonecast.sources.csv_tables import CSV_DIALECT
from zonecast.sources.keyed_folders import PartitionWriter

PROJECTION_COLUMNS = tuple(f"projection_{months}m" for months in HORIZON_MONTHS)
SCORE_COLUMNS = (
    "city",
    "zone",
    "lat",
    "lon",
    *SIGNALS,
    *WEIGHTS,
    SCORE,
    "hotspot_tier",
    *PROJECTION_COLUMNS,
)

_TEXT_COLUMNS = ("city", "zone", "hotspot_tier")
_SCHEMA = ", ".join(
    f"{name} {'string' if name in _TEXT_COLUMNS else 'double'}"
    for name in SCORE_COLUMNS
)
# An explicit line separator makes the reader preserve carriage returns inside names.
_DIALECT = {**CSV_DIALECT, "lineSep": "\n"}


def write_scores(
    scores_df: DataFrame,
    location: str,
    folders_by: str | None = None,
    keep_other_folders: bool = False,
) -> None:
    """Overwrite the scores. The output is sorted when read in file name order.

    If `folders_by` is set, partition the output by that column, with a separate ranking per ID.
    """
    sort_cols = ["city", desc(SCORE), "zone"]
    if folders_by:
        writer = PartitionWriter(location, folders_by, sort_cols, keep_other_folders)
        writer.csv(scores_df.select(folders_by, *SCORE_COLUMNS), _DIALECT)
    else:
        sorted_df = sort_with_skew_handling(scores_df.select(*SCORE_COLUMNS), sort_cols)
        sorted_df.write.mode("overwrite").options(**_DIALECT).csv(location)


def scores_exist(spark: SparkSession, location: str) -> bool:
    """Check for the `_SUCCESS` marker, which indicates that the scores were fully written."""
    return files.exists(spark, f"{location}/_SUCCESS")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the published scores with an explicit schema."""
    return spark.read.schema(_SCHEMA).options(**_DIALECT, multiLine=True).csv(location)
