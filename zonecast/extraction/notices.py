"""Parse municipal notices into declarations. A notice is keyed by `url` and `fetched_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from zonecast.functions.text import (
    WHITE_SPACE,
    clean_text,
    first_match,
    match_first_rule,
    null_if_empty,
    title_case,
    url_file_name,
)
from zonecast.plans.staging import with_columns_once

NOTICE_KEYS = ("url", "fetched_at")

# Keywords that identify a notice's type, in order of precedence.
_TYPE_RULES = (
    (("metro",), "Metro"),
    (("road",), "Road"),
    (("sewage",), "Sewage"),
    (("drainage",), "Drainage"),
    (("policy",), "Policy"),
    (("zoning",), "Land Use Change"),
    (("tender",), "Tender"),
    (("notification",), "Notification"),
    (("notice",), "Notice"),
)
# Keywords and their impact scores, in descending order so that the first match is the maximum.
_IMPACT_RULES = (
    (("metro",), 95.0),
    (("tender",), 92.0),
    (("road",), 90.0),
    (("land use",), 89.0),
    (("zoning",), 88.0),
    (("policy",), 85.0),
    (("sewer", "sewage"), 84.0),
    (("water",), 80.0),
    (("drain",), 78.0),
    (("notice", "notification"), 76.0),
    (("ward",), 70.0),
)
# Keywords in the text or URL that identify a notice's city, in order of precedence.
_CITY_RULES = ((("delhi", "mcd", "ndmc", "ncr"), "Delhi NCR"), (("pune",), "Pune"))
# Zone patterns in order of precedence, each paired with a prefix for the captured name.
_ZONE_PATTERNS = (
    (r"(?iu)ward ?no\.? ?([0-9]+[a-z]?)", "Ward "),
    (r"(?iu)zone ?([a-z])", ""),
    (r"(?iu)sector ?([0-9]+[a-z]?)", ""),
    (r"(?iu)locality ?[:\-] ?([a-z0-9 &\-]+)", ""),
)
_DATE = r"(?U)(?=[0-9])\b([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4})\b"
_LATITUDE = r"(?iu)lat(?:itude)? ?[:=] ?([0-9.]+)"
_LONGITUDE = r"(?iu)lon(?:gitude)? ?[:=] ?([0-9.]+)"

# Defaults for notices with no coordinates, date or impact keyword.
NOTICE_DEFAULT_COORDINATES = (28.6139, 77.2090)
_DEFAULT_DATE = "2026-04-20"
_DEFAULT_IMPACT = 60.0


def has_text() -> Column:
    """Check whether a page contains non-whitespace text. Scanned pages do not."""
    return coalesce(col("page_text").rlike(f"[^{WHITE_SPACE}]"), lit(False))


def group_pages_by_notice(notice_pages: DataFrame) -> DataFrame:
    """Return one row per notice, with its `pages` sorted by page number.

    Pages are deduplicated before the shuffle, so a row is never larger than one PDF's text.
    """
    pages = sort_array(collect_set(struct("page_no", "page_text")))
    return notice_pages.groupBy(*NOTICE_KEYS).agg(pages.alias("pages"))


def with_full_text(notices: DataFrame) -> DataFrame:
    """Add `full_text`, the cleaned text of all `pages`. It is empty for a scanned notice."""
    raw_text = array_join("pages.page_text", " ")
    return with_columns_once(notices, {"full_text": clean_text(raw_text)})


def notice_texts(notice_pages: DataFrame) -> DataFrame:
    """Return the `page_count` and `full_text` of each notice with non-empty text."""
    texts = with_full_text(group_pages_by_notice(notice_pages)).filter(
        "full_text != ''"
    )
    return texts.select(*NOTICE_KEYS, size("pages").alias("page_count"), "full_text")


def with_topic(texts: DataFrame) -> DataFrame:
    """Add `declaration_type` and `infra_impact_score`. Keywords also count inside other words."""
    lower_text = col("_lowered")
    kind = coalesce(
        match_first_rule(lower_text, _TYPE_RULES), lit("Municipal Declaration")
    )
    impact = coalesce(match_first_rule(lower_text, _IMPACT_RULES), lit(_DEFAULT_IMPACT))
    return (
        texts.withColumn("_lowered", lower("full_text"))
        .withColumns({"declaration_type": kind, "infra_impact_score": impact})
        .drop("_lowered")
    )


def with_zone(texts: DataFrame) -> DataFrame:
    """Add `zone` from the text, falling back to the file name. `zone_from` records the source."""
    zone_matches = (
        concat(lit(prefix), first_match(col("full_text"), pattern))
        for pattern, prefix in _ZONE_PATTERNS
    )
    file_name = replace(url_file_name(col("url")), lit(".pdf"))
    candidates = texts.withColumns(
        {
            "_in_text": null_if_empty(trim(coalesce(*zone_matches))),
            "_in_url": null_if_empty(
                title_case(clean_text(translate(file_name, "-_", "  ")))
            ),
        }
    )
    zone_source = when(isnotnull("_in_text"), "text").when(isnotnull("_in_url"), "url")
    return candidates.withColumns(
        {
            "zone": coalesce("_in_text", "_in_url", lit("Municipal Zone")),
            "zone_from": zone_source.otherwise("none"),
        }
    ).drop("_in_text", "_in_url")


def with_declaration(texts: DataFrame, default_date: str = _DEFAULT_DATE) -> DataFrame:
    """Add all declaration columns. `city` is null if no city keyword matches the text or URL."""
    text = col("full_text")
    lat, lon = NOTICE_DEFAULT_COORDINATES
    return (
        with_zone(with_topic(texts))
        .withColumn("_clues", lower(concat_ws(" ", "url", text)))
        .withColumns(
            {
                "city": match_first_rule(col("_clues"), _CITY_RULES),
                "announced_date": coalesce(first_match(text, _DATE), lit(default_date)),
                "lat": coalesce(
                    first_match(text, _LATITUDE).try_cast("double"), lit(lat)
                ),
                "lon": coalesce(
                    first_match(text, _LONGITUDE).try_cast("double"), lit(lon)
                ),
            }
        )
        .drop("_clues")
    )
