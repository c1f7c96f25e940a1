"""Parse titles, localities, labels and amounts from listing card text to build market rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from zonecast.extraction.portals import (
    PORTALS,
    STATUS_PATTERN,
    Portal,
    Portals,
    per_portal,
)
from zonecast.functions.numbers import ratio_or_zero, two_decimals
from zonecast.functions.text import first_match, match_first_rule

# Keywords that identify a card's city, in order of precedence.
_CITY_RULES = (
    (("pune",), "Pune"),
    (("mumbai",), "Mumbai"),
    (("bangalore", "bengaluru"), "Bangalore"),
    (("gurgaon", "gurugram"), "Gurgaon"),
    (("noida",), "Noida"),
)

# Patterns that capture an amount together with its unit, followed by the unit multipliers.
# Area patterns run on lowercased text and start with a literal so the regex engine can skip ahead.
_PRICE = r"₹ ?([0-9.,]++ ?(?:Cr|Lac)?)"
_PRICE_PER_SQFT = r"₹ ?([0-9,]++) ?(?iu:per sqft)"
_MEASURE = r"[0-9,]++(?:\.[0-9]++)?"
_AREA_LABEL = r" area(?<=super area|carpet area|built up area)"
_COVERED_AREA = rf"covered area is ({_MEASURE}) ?sq-ft"
_PRICE_UNIT_MULTIPLIERS = {"Cr": 10_000_000.0, "Lac": 100_000.0}
_AREA_UNIT_MULTIPLIERS = {"sqyrd": 9.0}
_DEFAULT_AREA_SQFT = 1000.0


def _parse_amount(text: Column, units: dict[str, float] | None = None) -> Column:
    """Parse text such as '1,250.5 Lac' into base units. Return 0 if it is null or has no number."""
    number = regexp_replace(text, r"[^0-9.]+", "").try_cast("double")
    if units:
        rules = [((unit,), multiplier) for unit, multiplier in units.items()]
        number = number * coalesce(match_first_rule(text, rules), lit(1.0))
    return coalesce(number, lit(0.0))


def listing_count(portals: Portals = PORTALS) -> Column:
    """Extract the advertised listing count from a portal's `page_text`, defaulting to 0."""

    def match_count(portal: Portal) -> Column:
        return coalesce(
            *(first_match(col("page_text"), c) for c in portal.count_patterns)
        )

    return _parse_amount(per_portal(portals, match_count))


def _extract_title(
    portals: Portals, text: Column, heading: Column, link_text: Column
) -> Column:
    fallback_title = per_portal(
        portals, lambda portal: first_match(text, portal.title_pattern)
    )
    return coalesce(heading, link_text, trim(fallback_title))


def _extract_locality(portals: Portals, text: Column) -> Column:
    return trim(
        per_portal(portals, lambda portal: first_match(text, portal.locality_pattern))
    )


def is_listing(card: Column, portals: Portals = PORTALS) -> Column:
    """Check whether a card has a title or a locality. Most navigation links have neither."""
    text = card["card_text"]
    title = _extract_title(portals, text, card["heading"], card["link_text"])
    return coalesce(title, _extract_locality(portals, text)).isNotNull()


def _with_lower_text(cards: DataFrame) -> DataFrame:
    """Add `lower_text` if missing, so the text is lowercased only once for all keyword rules."""
    if "lower_text" in cards.columns:
        return cards
    return cards.withColumn("lower_text", lower("card_text"))


def with_title_and_zone(cards: DataFrame, portals: Portals = PORTALS) -> DataFrame:
    """Add `title`, `locality` and the `zone` derived from them. All are nullable."""
    text = col("card_text")
    title = _extract_title(portals, text, col("heading"), col("link_text"))
    parsed = cards.withColumns(
        {"title": title, "locality": _extract_locality(portals, text)}
    )
    return parsed.withColumn("zone", coalesce("locality", "title"))


def with_labels(cards: DataFrame, portals: Portals = PORTALS) -> DataFrame:
    """Add `property_status`, `transaction_type` and `city` (null if no city keyword matches)."""
    text = col("card_text")
    transaction = per_portal(
        portals, lambda portal: first_match(text, portal.transaction_pattern)
    )
    return _with_lower_text(cards).withColumns(
        {
            "city": match_first_rule(col("lower_text"), _CITY_RULES),
            "property_status": coalesce(
                first_match(text, STATUS_PATTERN), lit("Unknown")
            ),
            "transaction_type": coalesce(transaction, lit("New Property")),
        }
    )


def _estimate_area(portal: Portal) -> Column:
    rules = (
        (("shop", "showroom"), portal.shop_area),
        (("builder floor", "independent house"), portal.house_area),
        (("apartment", "flat"), portal.flat_area),
    )
    return coalesce(match_first_rule(col("lower_text"), rules), lit(_DEFAULT_AREA_SQFT))


def _extract_area(portal: Portal) -> Column:
    area_pattern = (
        rf"{_AREA_LABEL}{portal.area_gap_pattern}({_MEASURE} ?(?:sqft|sqyrd))"
    )
    text = col("lower_text")
    return coalesce(first_match(text, area_pattern), first_match(text, _COVERED_AREA))


def with_price_and_area(cards: DataFrame, portals: Portals = PORTALS) -> DataFrame:
    """Add `price_current`, `area_sqft`, `area_estimated` and `price_psf_current`."""
    text = col("card_text")
    area = col("_area")
    rate = col("_rate")
    raw_amounts = {
        "_price": regexp_extract(text, _PRICE, 1),
        "_area": per_portal(portals, _extract_area),
        "_rate": regexp_extract(text, _PRICE_PER_SQFT, 1),
    }
    parsed = (
        _with_lower_text(cards)
        .withColumns(raw_amounts)
        .withColumns(
            {
                "_area": _parse_amount(area, _AREA_UNIT_MULTIPLIERS),
                "_rate": _parse_amount(rate),
            }
        )
    )
    imputed = parsed.withColumns(
        {
            "price_current": _parse_amount(col("_price"), _PRICE_UNIT_MULTIPLIERS),
            "area_sqft": when(area == 0, per_portal(portals, _estimate_area)).otherwise(
                area
            ),
            "area_estimated": area == 0,
        }
    )
    per_sqft = when(rate == 0, col("price_current") / col("area_sqft")).otherwise(rate)
    return imputed.withColumn("price_psf_current", per_sqft).drop(
        "_price", "_area", "_rate"
    )


def with_market_fields(cards: DataFrame, portals: Portals = PORTALS) -> DataFrame:
    """Add all market row columns. Each card must already have its page's `listing_count`."""
    monthly_rent = per_portal(
        portals,
        lambda p: greatest(
            lit(p.lowest_monthly_rent), col("area_sqft") * p.monthly_rent_per_sqft
        ),
    )
    is_ready = col("lower_text").contains("ready to move")
    count = col("listing_count")
    label = per_portal(portals, lambda p: p.label)
    return with_price_and_area(
        with_labels(with_title_and_zone(cards, portals), portals), portals
    ).withColumns(
        {
            "listing_density": when(count == 0, 1.0).otherwise(count),
            "search_volume": count,
            "price_psf_12m_ago": col("price_psf_current")
            * per_portal(portals, lambda p: p.last_year_price_ratio),
            "rental_yield": two_decimals(
                ratio_or_zero(monthly_rent * 12.0, col("price_current")) * 100.0
            ),
            "rental_absorption": per_portal(
                portals,
                lambda p: when(is_ready, p.ready_absorption).otherwise(
                    p.other_absorption
                ),
            ),
            "property_title": coalesce("title", "zone"),
            "declaration_type": concat_ws(" ", label, "transaction_type"),
        }
    )
