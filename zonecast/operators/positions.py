"""Estimate zone positions from declarations, whose coordinates are often placeholders or typos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, when

from zonecast.extraction.notices import NOTICE_DEFAULT_COORDINATES
from zonecast.extraction.table_rows import TABLE_DEFAULT_COORDINATES
from zonecast.functions.formula import DEFAULT_CITY
from zonecast.functions.geo import distance_km
from zonecast.operators.features import ZONE_KEYS
from zonecast.plans.running import compute_medians, with_medians
from zonecast.plans.staging import stage

# A declaration further than this from its zone's position is an outlier.
OUTLIER_DISTANCE_KM = 25.0


def has_valid_coordinates() -> Column:
    """Return whether the coordinates are in range and are not an extractor's placeholder."""
    is_placeholder_sql = " OR ".join(
        f"lat = {lat!r}D AND lon = {lon!r}D"
        for lat, lon in (TABLE_DEFAULT_COORDINATES, NOTICE_DEFAULT_COORDINATES)
    )
    return expr(f"abs(lat) <= 90 AND abs(lon) <= 180 AND NOT ({is_placeholder_sql})")


def km_from_zone(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Return the distance in km from the given coordinates to (`zone_lat`, `zone_lon`)."""
    return distance_km(col(lat_col), col(lon_col), col("zone_lat"), col("zone_lon"))


def compute_median_positions(municipal: DataFrame) -> DataFrame:
    """Compute each zone's exact median `lat` and `lon` from declarations with valid coordinates.

    Zones of the placeholder city 'default' are excluded. The input is read more than once, so
    callers should stage it.
    """
    geolocated = municipal.filter(
        has_valid_coordinates() & (col("city") != DEFAULT_CITY)
    )
    coordinates = geolocated.unpivot(list(ZONE_KEYS), ["lat", "lon"], "axis", "degrees")
    axis_medians = compute_medians(coordinates, [*ZONE_KEYS, "axis"], "degrees")
    return axis_medians.groupBy(*ZONE_KEYS).agg(
        expr("max(median) FILTER (WHERE axis = 'lat') AS lat"),
        expr("max(median) FILTER (WHERE axis = 'lon') AS lon"),
    )


def _with_zone_position(municipal: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the zone's median position as `zone_lat` and `zone_lon`, dropping zones without one."""
    known_city_rows = municipal.filter(col("city") != DEFAULT_CITY)
    declarations = stage(
        known_city_rows.select(*extra_columns, *ZONE_KEYS, "lat", "lon")
    )
    valid_coords = {
        f"zone_{axis}": when(has_valid_coordinates(), col(axis))
        for axis in ("lat", "lon")
    }
    return with_medians(declarations, ZONE_KEYS, valid_coords).filter(
        isnotnull("zone_lat")
    )


def zone_positions(
    municipal: DataFrame, outlier_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Return median zone positions with counts of located, unlocated and outlier declarations."""
    return (
        _with_zone_position(municipal)
        .groupBy(*ZONE_KEYS)
        .agg(
            F.min("zone_lat").alias("lat"),
            F.min("zone_lon").alias("lon"),
            count_if(has_valid_coordinates()).alias("located_rows"),
            count_if(~has_valid_coordinates()).alias("unlocated_rows"),
            count_if(has_valid_coordinates() & (km_from_zone() > outlier_km)).alias(
                "stray_rows"
            ),
        )
    )


def swapped_coordinates(
    municipal: DataFrame, outlier_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Find outlier declarations that fall near their zone once `lat` and `lon` are swapped."""
    is_near_when_swapped = (F.abs("lon") <= 90) & (
        km_from_zone("lon", "lat") <= outlier_km
    )
    return (
        _with_zone_position(municipal, "declaration_id")
        .filter((km_from_zone() > outlier_km) & is_near_when_swapped)
        .select("declaration_id", *ZONE_KEYS, "lat", "lon", "zone_lat", "zone_lon")
        .distinct()
    )
