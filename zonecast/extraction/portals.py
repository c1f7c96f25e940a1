"""Per-portal configuration profiles for the shared listing extractor."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Matches the building status on word boundaries.
STATUS_PATTERN = (
    r"(?=[RUNrun])(?iU)\b(Ready to Move|Under Construction|New Property|Resale)\b"
)


@dataclass(frozen=True)
class Portal:
    """Parsing rules and default values for a portal. Patterns are Java regular expressions."""

    kind: str
    label: str
    # A link is a listing link if its href contains one of these substrings or starts with a prefix.
    link_marks: tuple[str, ...]
    link_prefixes: tuple[str, ...]
    # Number of leading characters used to deduplicate cards within a page.
    identity_length: int
    heading_tags: tuple[str, ...]
    # Link texts up to this length are buttons such as 'Photos', not titles.
    button_length: int
    # The listing count comes from the first pattern that matches the page text.
    count_patterns: tuple[str, ...]
    title_pattern: str
    locality_pattern: str
    transaction_pattern: str
    # Separator between a label such as 'carpet area' and its value.
    area_gap_pattern: str
    # Default areas in square feet for cards with no area.
    shop_area: float
    house_area: float
    flat_area: float
    # Used to impute historical price, rent and absorption, which cards don't provide.
    last_year_price_ratio: float
    lowest_monthly_rent: float
    monthly_rent_per_sqft: float
    ready_absorption: float
    other_absorption: float


PORTAL_A = Portal(
    kind="portal_a",
    label="Portal A",
    link_marks=("pdpid", "project"),
    link_prefixes=(),
    identity_length=300,
    heading_tags=("h1", "h2", "h3", "h4"),
    button_length=8,
    count_patterns=(
        r"Properties ?\(([0-9][0-9,]*+)\)",
        r"(?iu)([0-9][0-9,]*+)\+? ?result",
    ),
    title_pattern=r"(?iu)^(.*?) (?:SUPER AREA|CARPET AREA|STATUS|TRANSACTION|FURNISHING)",
    locality_pattern=r"(?iu)for sale in ([^.]+?)(?:\. |$)",
    transaction_pattern=r"(?iu)TRANSACTION ([A-Za-z ]++)$",
    area_gap_pattern=" ",
    shop_area=1200.0,
    house_area=1800.0,
    flat_area=1500.0,
    last_year_price_ratio=0.92,
    lowest_monthly_rent=25000.0,
    monthly_rent_per_sqft=35.0,
    ready_absorption=85.0,
    other_absorption=68.0,
)
PORTAL_B = Portal(
    kind="portal_b",
    label="Portal B",
    link_marks=("portal-b.example",),
    link_prefixes=("/",),
    identity_length=320,
    heading_tags=("h1", "h2", "h3", "h4", "h5"),
    button_length=6,
    count_patterns=(
        r"(?iu)([0-9][0-9,]*+)\+? ?(?:Apartments|Flats|Houses|Properties|Listing)",
    ),
    title_pattern=r"(?iu)^(.*?) (?:Price|₹|Transaction|Carpet|Super Area)",
    locality_pattern=r"(?iu)in ([A-Za-z0-9 &\-]+?)(?:, ?Delhi| Delhi|\.|$)",
    transaction_pattern=STATUS_PATTERN,
    area_gap_pattern=" ?",
    shop_area=900.0,
    house_area=1600.0,
    flat_area=1300.0,
    last_year_price_ratio=0.91,
    lowest_monthly_rent=20000.0,
    monthly_rent_per_sqft=32.0,
    ready_absorption=82.0,
    other_absorption=67.0,
)
PORTALS = (PORTAL_A, PORTAL_B)

Portals = Sequence[Portal]


def apply_portal_overrides(overrides: Mapping[str, Mapping]) -> Portals:
    """Return the built-in profiles with JSON-style field overrides applied, keyed by portal kind.

    A new kind must set 'like' to the existing kind it inherits from.
    """
    portals = {portal.kind: portal for portal in PORTALS}
    for kind, fields in overrides.items():
        fields = {k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
        if (base_kind := fields.pop("like", kind)) not in portals:
            raise ValueError(
                f"The portal {kind} must be 'like' one of: {', '.join(portals)}"
            )
        portals[kind] = replace(portals[base_kind], kind=kind, **fields)
    return tuple(portals.values())


def per_portal(
    portals: Portals, get_value: Callable[[Portal], Column | str | float]
) -> Column:
    """Return the value for the portal matching the row's `source_kind`, or null if none matches."""
    kind = col("source_kind")
    return coalesce(
        *(when(kind == portal.kind, get_value(portal)) for portal in portals)
    )
