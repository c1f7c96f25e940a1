"""Small synthetic test tables with ties, duplicates, hot keys and malformed text."""

import json
import random
from datetime import date, datetime

CITY_VALUES = (
    "Pune",
    "Pune",
    "Pune",
    "pune ",
    "Ārdhapur",
    "default",
    None,
    "N/A",
    'Port "X", West',
)
ZONE_VALUES = (
    *["Sector 4"] * 8,
    "sector-4",
    "Sector\N{NO-BREAK SPACE}4",
    "Sectr 4",
    "Sector 41",
    "Ward 1",
    " Ward 1",
    "Wards 1",
    "Hill\r\nSide\\",
    "#वेलकुंज 😀",
    "वेलकुंज 😀",
    "-",
    "x",
    "",
    "null",
)
EDGE_CASE_NUMBERS = (
    " 64 ",
    "+32.",
    ".5e2",
    "0",
    "-16",
    "1e999",
    "1d",
    "0x10",
    "1,024",
    " ",
    "NaN",
    None,
)
LABELS = ("Portal A Resale", "Portal B", "portal a", "Portal Bx")
TIMESTAMPS = (
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 29),
    datetime(2024, 7, 30),
    datetime(2025, 1, 1),
    datetime(2025, 2, 28),
)
# A chain of points under 2 km apart, both sides of the antimeridian, a pole, placeholder
# coordinates and an out-of-range latitude.
POINTS = (
    *((str(18.5 + step / 64), "73.75") for step in range(6)),
    ("-16.5", "179.9921875"),
    ("-16.5", "-179.9921875"),
    ("90", "10"),
    ("28.61", "77.20"),
    ("28.6139", "77.209"),
    ("173.75", "18.5"),
)
DATES = (
    *("2024-01-31", "31/1/24", "31-01-2024", "1/2/2024"),
    *("30/2/2024", "1/2-2024", " 2024-01-31", None),
)

PAGES = {
    "municipal": (
        "<table><tr><th>Ward<th>Work</th></th><th>Impact</th><th>Population</th></tr>"
        "<tr><td>Award 7</td><td></td><td>Rs. 500</td><td>1.2.3</td></tr>"
        "<tr><td></td><td>ZONE<table><tr><td>Sector 4</td><td>5-</td></tr></table></td></tr>"
        "<tr><td>Sector 4<td>-12</tr><tr></tr></table></td></table><tr><td>Ward 9</td><td>1</td>",
        "<TABLE><tr><th>Zone</th><th>City|Lat</th><th>Lng</th><th>Published</th></tr>"
        "<tr><td>Sector&nbsp;4</td><td>Pune</td><td>73.5°</td><td/>x</tr>"
        "<tr><td>n/a</td><td>None</td><td>ward</td></tr><tr><td>Ward 1</td></tr>",
        "<table></table><p>nothing",
    ),
    "listing": (
        "<table><th>Locality</th><th>Rental absorption</th><th>Price velocity</th><th>12M</th>"
        "<tr><td>Sector 4</td><td>80%</td><td>₹6,400</td><td>0</td></tr>"
        "<tr><td></td><td>1</td><td>2</td></tr><tr><td>Ward 1</td><td>.</td><td>512.</td></tr>"
        "<template><tr><td>Hidden</td><td>1</td><td>2</td></tr></template></table>",
        "<table><tr><td>Zone</td><td>Price</td><td>Yield</td></tr><!-- <tr><td>a<td>b<td>c -->"
        "</table><table><th></th><th>ward</th><tr><td></td><td>Ward 1</td><td></td></tr></table>",
        "",
    ),
    "portal_a": (
        "<!DOCTYPE html><title>1,2 results</title>"
        "<script>a = '<a href=pdpid>Properties (9)'</script>"
        "<div><span><a href='/x?project=1&amp;y' title='a > b'>Photos</a></span><h2> </h2>"
        "<h5>Small</h5>Shop for sale in Sector 4. Pune SUPER AREA 100 SqYrd ₹1.5 Cr Presale "
        "TRANSACTION Bank Auction<a href=/pdpid/></a></div>"
        f"<li><a href=pdpid>{'long 😀 ' * 50}one</a></li><li><a href=pdpid>{'long 😀 ' * 50}two</a>"
        "</li><li><a href=pdpid>Go</a></li><li><a href=PDPID>Not a listing</a></li>"
        "<section><a href=pdpid></a></section>"
        "<p><a href=pdpid>See</a> Flat STATUS ready to MOVE ₹ 1.2.3 Lac ₹, per sqft</p>",
        "<h1>Properties<b>(1,024)</b></h1><a href=project>Builder floor in Gurugram</a> a < b "
        "carpet area 0 sqft covered area is 900 sq-ft &#8377;64 lac &#x20b9;4,096 Per SqFt",
        "<div><template><b>unseen</div>seen<style>p{}</style></b></span>",
    ),
    "portal_b": (
        "8+ flats<article><A HREF='/'>Home page</A> Villa in Ward 1, Delhi Super area800sqft "
        "₹80 Lac Resale</article><div><a href='https://portal-b.example/1'>Go</a> Cabin Sector 4."
        "<h5>Noida &amp; Pune</h5> Covered area is 1,000.5 Sq-ft</div><div><a href=/>Hi</a></div>",
        "<ul><li><a href='/p'>View</a> Independent House Price ₹2Cr<li><a href='/q'>Next one</a>",
    ),
    "sitemap": ("<table><tr><td>Ward 1</td><td>1</td><td>2</td></tr></table>",),
}
NOTICES = (
    (
        "a/plan.pdf",
        ("Concrete works, WARD\nNo.12b. land", "\fuse dated 1/2/2024x 03-04-25", None),
    ),
    (
        "b/annexe2b_o'neil--x.pdf.pdf?dl=a/b#p",
        ("broad drain; flat = 28.5. colon: 73.25",),
    ),
    ("c/", (" ", "nothing\N{NO-BREAK SPACE}to say")),
    ("d/_.pdf", ("Locality - Sector & Co (pune) é1/2/2024 latitude:18.5",)),
    ("e/ĀREA%20x.PDF", ("sewer tender",)),
    ("f/scan.pdf", ("\t", None)),
    ("g/x.pdf", ("ozone layer in sector 4, Pune",)),
)
MARKET_HEADER = (
    "zone,listing_density,price_psf_current,price_psf_12m_ago,rental_yield,rental_absorption,"
    "search_volume"
)
MUNICIPAL_HEADER = "zone,lat,lon,declaration_type,announced_date,infra_impact_score"
HISTORY_HEADER = (
    "city,zone,municipal_lead_raw,listing_density,rental_absorption,search_volume,pricing_velocity,"
    "undervaluation_raw,observed_roi_24m"
)
CSV_TEXTS = {
    "market": (
        f'\N{BYTE ORDER MARK}\r\n\n"city",{MARKET_HEADER},zone\r\n,A,1,2,3,4,5,6,B,surplus\r\n\r\n'
        '"","say ""hi"",\r\n\r\nB\\"," 8 ",4,0,4,"5",7\r\n""\r\n,C,1,2\r\n,5" pipe,2,2,2,2,2,2',
        f"{MARKET_HEADER}\nA,1,2,3,4,5,6\n",
        f"{MARKET_HEADER}\n,1,2,3,4,5,6\nA,1,2,3,4,5,6\n \nA,1,2,3,4,5,6\nB,9,8,7,6,5,4\n",
        MARKET_HEADER,
        f" {MARKET_HEADER.replace('rental', 'Rental')}\nA,1,2,3,4,5,6\n",
        None,
    ),
    "municipal": (
        f"{MUNICIPAL_HEADER}\nA,1,2,Road,,70\nA,3,4,,soon,90\nB,5,6,Road,,50\nC,x,6,Road,,50",
        f"{MUNICIPAL_HEADER}\nB,1,2,Road,,70\n",
        f"{MUNICIPAL_HEADER},city\nA,1,2,Road,,70,Elsewhere\n",
        "",
    ),
    "historical": (
        f"{HISTORY_HEADER}\n"
        + "".join(f",A,{n},{n % 3},2,3,4,{n % 2},{n * n}\n" for n in range(5)),
        f"{HISTORY_HEADER}\n" + "".join(f"Pune,A,{n},1,2,3,4,5,6\n" for n in range(4)),
        f"{HISTORY_HEADER}\n",
        "zone\nA\n",
    ),
    "notes": ("a,b\n1,2", "\n\n"),
}
WEIGHT_FILES = (
    '{"Pune": {"municipal": 1}, "Pune": 3, "default": {"demand": "2", "note": [{"demand": 9}]}}',
    '{"default": {"municipal": 1}} and more',
    "{'default': {'municipal': 1}}",
    '[{"default": {"municipal": 1}}]',
    '{"a": "{\\"municipal\\": 1}", "b": {"demand": null}, "c": {"demand": true}, "d": null, "": {},'
    ' "e": {"municipal": -1}, "f": {"demand": "high"}, "g": [1], "h": {"demand": [1]}}',
    None,
    '{"Pune": 1, "Pune": {"municipal": 3, "demand": 1, "undervaluation": -3}, '
    '"\\u0100rdhapur": {"municipal": -1, "demand": 2e0}, "Port \\"X\\", West": {}}',
)


def _random_number_cell(rng, *typical_values):
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.03
        else str(rng.choice(typical_values))
    )


def _generate_market_rows(rng):
    rows = []
    for _ in range(700):
        row = {
            "scraped_at": rng.choice(TIMESTAMPS),
            "city": rng.choice((*CITY_VALUES, "Undeclared")),
            "zone": rng.choice(ZONE_VALUES),
            "listing_density": _random_number_cell(rng, 10, 20, 74),
            "price_psf_current": _random_number_cell(
                rng, 4000, 4000, 4100, 4300, 4700, 400000
            ),
            "price_psf_12m_ago": _random_number_cell(rng, 0, 3900, 4000),
            "rental_yield": _random_number_cell(rng, 2.5, 3, 4),
            "rental_absorption": _random_number_cell(rng, 67, 85),
            "search_volume": _random_number_cell(rng, 100, 300, 700),
            "property_title": rng.choice(("2 BHK Flat", "2 BHK Flat", "Shop", "None")),
            "property_status": rng.choice(("Resale", "Under Construction", "")),
            "area_sqft": _random_number_cell(rng, "900", "900.0", "9e2", "1200"),
            "price_current": _random_number_cell(
                rng, 9500, 9700, 9900, 10000, 10100, 10300, 10301
            ),
            "declaration_type": rng.choice(LABELS),
        }
        rows += [row] * rng.choice((1, 1, 1, 2))
    rows += [
        rows[0] | {"city": "Pune", "zone": "Sector 4", "declaration_type": "Portal A"}
    ] * 400
    return [
        row | {"row_id": n}
        for row, n in zip(rows, rng.sample(range(-999, 999), len(rows)))
    ]


def _generate_municipal_rows(rng):
    rows = []
    for declaration_id in range(160):
        zone = rng.choice(
            ZONE_VALUES[:9] + ZONE_VALUES[11:13] + ZONE_VALUES[15:17] + ZONE_VALUES[19:]
        )
        lat, lon = (
            rng.choice(POINTS)
            if rng.random() < 0.3
            else POINTS[ZONE_VALUES.index(zone) % 9]
        )
        row = {
            "declaration_id": declaration_id,
            "scraped_at": rng.choice(TIMESTAMPS[1:]),
            "city": rng.choice(CITY_VALUES),
            "zone": zone,
            "lat": _random_number_cell(rng, lat),
            "lon": lon,
            "declaration_type": rng.choice(("Road", "Road", "Metro", "nan")),
            "announced_date": rng.choice(DATES),
            "infra_impact_score": _random_number_cell(rng, 45, 81.5, 92, 95),
        }
        rows += [row] * rng.choice((1, 1, 1, 3))
    return rng.sample(rows, len(rows))


def _generate_history_rows(rng):
    dates = (date(2019, 1, 1), date(2019, 1, 2), date(2020, 1, 1), date(2021, 1, 1))
    dates += tuple(date(2022, month, 1) for month in (1, 4, 7, 10))

    def make_row(city):
        lead = rng.randrange(40, 100)
        density = rng.randrange(100)
        return {
            "as_of": rng.choice(dates),
            "city": city,
            "zone": "Sector 4",
            "municipal_lead_raw": str(lead),
            "listing_density": str(density),
            "rental_absorption": "70",
            "search_volume": str(rng.randrange(500)),
            "pricing_velocity": str(rng.randrange(-8, 8) / 64),
            "undervaluation_raw": str(rng.randrange(8) / 8192),
            "observed_roi_24m": str(lead / 4 + density / 8 + rng.randrange(-24, -16)),
        }

    rows = [
        make_row(rng.choice(CITY_VALUES)) | {"zone": rng.choice(ZONE_VALUES)}
        for _ in range(400)
    ]
    rows += [make_row("Three") for _ in range(3)] + [make_row("Four") for _ in range(4)]
    rows += [make_row("Flat returns") | {"observed_roi_24m": "0.1"} for _ in range(30)]
    base_row = make_row("Flat signals")
    rows += [
        base_row | {"observed_roi_24m": str(n), "as_of": dates[n % 8]}
        for n in range(30)
    ]
    for sign, city in ((1, "Aligned"), (-1, "Opposed")):
        rows += [
            base_row
            | {
                "city": city,
                "municipal_lead_raw": str(n),
                "observed_roi_24m": str(sign * n),
            }
            for n in range(5)
        ]
    return [
        row | {"history_id": n} for n, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_fetches(rng):
    rows = [
        {
            "url": f"https://site.example/{page if attempt == 0 else rng.randrange(5)}",
            "source_kind": kind,
            "fetched_at": TIMESTAMPS[-1] if attempt == 0 else rng.choice(TIMESTAMPS),
            "http_status": (
                200 if attempt == 0 else rng.choice((200, 200, 399, 400, None))
            ),
            "html": None if attempt == 5 else html,
        }
        for kind, pages in PAGES.items()
        for page, html in enumerate(pages)
        for attempt in range(8)
    ]
    return [row | {"fetch_id": n} for n, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_notice_pages(rng):
    versions = [(path, TIMESTAMPS[3], texts) for path, texts in NOTICES]
    versions += [
        ("f/scan.pdf", TIMESTAMPS[0], ("metro",)),
        ("g/x.pdf", TIMESTAMPS[0], ("road", "old")),
    ]
    rows = [
        {
            "url": f"https://site.example/{path}",
            "fetched_at": fetched_at,
            "page_no": 5 * page_no,
            "page_text": text,
        }
        for path, fetched_at, texts in versions
        for page_no, text in enumerate(texts, 1)
        for _ in range(rng.choice((1, 2)))
    ]
    return rng.sample(rows, len(rows))


def _generate_configs():
    urls = [f"https://site.example/{n}" for n in (0, 1, 1, 2, 3, 9)]
    full_config = {f"{kind}_urls": urls for kind in PAGES}
    full_config["municipal_pdf_urls"] = [
        f"https://site.example/{path}" for path, _ in NOTICES
    ]
    mixed_values = [None, 7, [urls[0]], {"url": urls[0]}, urls[0], "", '["é\\"]']
    config_texts = (
        json.dumps(full_config | {"default_city": "Pune"}),
        json.dumps(full_config | {"default_city": "n/a"}, indent=1).replace("/", "\\/"),
        json.dumps(
            {
                "default_city": 5,
                "listing_urls": mixed_values,
                "portal_a_urls": json.dumps(urls),
            }
        ),
        json.dumps(
            {"default_city": "", "municipal_urls": mixed_values, "portal_b_urls": None}
        ),
        json.dumps([full_config]),
        json.dumps(full_config)[:-1],
        json.dumps(full_config) + "]",
        "{}",
        "null",
        "",
        None,
    )
    return [
        {"workspace_id": n, "config_json": text} for n, text in enumerate(config_texts)
    ]


def _generate_csv_files(rng):
    folders = {"historical": ("historical", "sample"), "notes": ("sample",)}
    rows = [
        {
            "workspace_id": workspace_id,
            "folder": folder,
            "dataset": dataset,
            "csv_text": text,
        }
        for workspace_id in range(24)
        for dataset, texts in CSV_TEXTS.items()
        for folder in folders.get(dataset, ("sample", "ingested", "Ingested"))
        if rng.random() < 0.7
        for text in [texts[0] if workspace_id < 2 else rng.choice(texts)]
    ]
    return [row | {"file_id": n} for n, row in enumerate(rows)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    save_times = (*TIMESTAMPS[1:6], TIMESTAMPS[6], TIMESTAMPS[6])
    return {
        "market_metrics": _generate_market_rows(rng),
        "municipal_declarations": _generate_municipal_rows(rng),
        "historical_roi": _generate_history_rows(rng),
        "portal_pages": _generate_fetches(rng),
        "notice_pages": _generate_notice_pages(rng),
        "source_configs": _generate_configs(),
        "csv_files": _generate_csv_files(rng),
        "weight_files": [
            {"version_id": n, "saved_at": saved_at, "weights_json": text}
            for n, (saved_at, text) in enumerate(
                zip(save_times, WEIGHT_FILES, strict=True)
            )
        ],
    }
