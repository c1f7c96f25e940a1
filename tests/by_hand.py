"""Naive standard-library reference implementation of extraction, used to validate Spark output."""

import csv
import io
import re
from collections import defaultdict
from functools import cached_property
from html.parser import HTMLParser
from urllib.parse import urlsplit

from tests.support import run_reference_sql, read_table_rows

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def below(self, *tags):
        for child in self.children:
            if isinstance(child, Node):
                if child.name in tags:
                    yield child
                yield from child.below(*tags)

    def above(self):
        return [self.parent, *self.parent.above()] if self.parent else []

    @property
    def text(self):
        return " ".join(" ".join(getattr(c, "text", c) for c in self.children).split())


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Node("")]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(self.stack[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.stack) if node.name == tag]
        if depths:
            del self.stack[depths[-1] :]

    def handle_data(self, data):
        if not any(node.name in ("script", "style", "template") for node in self.stack):
            self.stack[-1].children.append(data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.stack[0]


def extract_group(pattern, text, flags=re.IGNORECASE):
    match = re.search(pattern, text, flags)
    return match[1].strip() if match else None


def parse_number(text, default=None):
    try:
        return float(text)
    except (TypeError, ValueError):
        return default


def parse_lenient_number(text, default=None):
    return parse_number("".join(c for c in text or "" if c in "0123456789.-"), default)


def lookup_by_keyword(text, mapping, default=None):
    return next(
        (value for keyword, value in mapping.items() if keyword in text.lower()),
        default,
    )


def extract_table_rows(root):
    for table_no, table in enumerate(root.below("table"), 1):
        for row_no, row in enumerate(table.below("tr"), 1):
            yield {
                "table_no": table_no,
                "row_no": row_no,
                "headers": [header.text.lower() for header in table.below("th")],
                "cells": [cell.text for cell in row.below("td")],
            }


def under(row, pattern):
    matches = [
        cell
        for header, cell in zip(row["headers"], row["cells"])
        if re.search(pattern, header)
    ]
    return matches[0] or None if matches else None


def declaration_in(row):
    cells = row["cells"]
    if len(cells) >= 2 and any(
        re.search("zone|sector|ward", cell.lower()) for cell in cells
    ):
        return row | {
            "city": under(row, "city|district"),
            "zone": under(row, "zone|sector|ward") or cells[0],
            "lat": parse_lenient_number(under(row, "lat"), 28.61),
            "lon": parse_lenient_number(under(row, "lon|lng"), 77.2),
            "declaration_type": under(row, "project|work|declaration|type")
            or "Public Works",
            "announced_date": under(row, "date|announced|published")
            or str(row["fetched_at"])[:10],
            "infra_impact_score": parse_lenient_number(
                under(row, "impact|priority|score"),
                parse_lenient_number(cells[-1], 60.0),
            ),
        }


def rate_in(row):
    cells = row["cells"]
    if len(cells) >= 3 and (
        zone := under(row, "zone|locality|sector|ward") or cells[0]
    ):
        price = parse_lenient_number(under(row, "current|price|psf"), 0.0)
        return row | {
            "city": under(row, "city|district"),
            "zone": zone,
            "listing_density": parse_lenient_number(
                under(row, "listing|inventory"), 0.0
            ),
            "price_psf_current": price,
            "price_psf_12m_ago": parse_lenient_number(
                under(row, "12m|last year|previous"), price
            ),
            "rental_yield": parse_lenient_number(under(row, "yield|rental"), 0.0),
            "rental_absorption": parse_lenient_number(
                under(row, "absorption|occupancy"), 0.0
            ),
            "search_volume": parse_lenient_number(under(row, "search|demand"), 0.0),
        }


def extract_cards(root, is_portal_a):
    unique_cards = {}
    for link in root.below("a"):
        href_pattern = "pdpid|project" if is_portal_a else r"^/|portal-b\.example"
        if re.search(href_pattern, link.attributes.get("href") or ""):
            containers = [
                n for n in link.above() if n.name in ("article", "li", "div", "section")
            ]
            card = (containers or [link.parent])[0]
            unique_cards.setdefault(card.text[: 300 if is_portal_a else 320], card)
    unique_cards.pop("", None)
    for card_no, card in enumerate(unique_cards.values(), 1):
        headings = [
            h.text
            for h in card.below(*(f"h{n}" for n in range(1, 5 if is_portal_a else 6)))
        ]
        link_texts = [
            a.text for a in card.below("a") if len(a.text) > (8 if is_portal_a else 6)
        ]
        yield {
            "card_no": card_no,
            "card_text": card.text,
            "heading": next(filter(None, headings), None),
            "link_text": next(iter(link_texts), None),
        }


def extract_listing_count(text, is_portal_a):
    digits = "([0-9][0-9,]*)"
    count_text = (
        extract_group(rf"Properties ?\({digits}\)", text, 0) if is_portal_a else None
    )
    suffixes = "result" if is_portal_a else "Apartments|Flats|Houses|Properties|Listing"
    return parse_lenient_number(
        count_text or extract_group(rf"{digits}\+? ?(?:{suffixes})", text), 0.0
    )


def parse_card(card, is_portal_a, listing_count):
    def by_portal(a_value, b_value):
        return a_value if is_portal_a else b_value

    text = card["card_text"]
    title_delimiters = by_portal(
        "SUPER AREA|CARPET AREA|STATUS|TRANSACTION|FURNISHING",
        "Price|₹|Transaction|Carpet|Super Area",
    )
    title = (
        card["heading"]
        or card["link_text"]
        or extract_group(f"^(.*?) (?:{title_delimiters})", text)
    )
    locality_pattern = by_portal(
        r"for sale in ([^.]+?)(?:\. |$)", r"in ([a-z0-9 &-]+?)(?:(?:, ?| )Delhi|\.|$)"
    )
    zone = (locality := extract_group(locality_pattern, text)) or title
    status = extract_group(
        r"\b(ready to move|under construction|new property|resale)\b", text
    )
    transaction_type = (
        by_portal(extract_group("TRANSACTION ([a-z ]+)$", text), status)
        or "New Property"
    )

    amount, price_unit = (re.findall("₹ ?([0-9.,]+) ?(Cr|Lac)?", text) or [("", "")])[0]
    price = (
        parse_lenient_number(amount, 0.0) * {"Cr": 1e7, "Lac": 1e5, "": 1}[price_unit]
    )
    size_pattern = r"([0-9,]+(?:\.[0-9]+)?)"
    label_pattern = f"(?:super|carpet|built up) area {by_portal('', '?')}"
    area_matches = re.findall(f"(?i){label_pattern}{size_pattern} ?sq(ft|yrd)", text)
    area_text, area_unit = (
        area_matches
        or re.findall(f"(?i)covered area is {size_pattern} ?sq-(ft)", text)
        or ["00"]
    )[0]
    parsed_area = parse_lenient_number(area_text, 0.0) * (
        9 if area_unit.lower() == "yrd" else 1
    )
    shop, house, flat = by_portal((1200.0, 1800.0, 1500.0), (900.0, 1600.0, 1300.0))
    default_areas = {
        "shop": shop,
        "showroom": shop,
        "builder floor": house,
        "independent house": house,
    }
    area = parsed_area or lookup_by_keyword(
        text, default_areas | {"apartment": flat, "flat": flat}, 1000.0
    )
    price_psf = (
        parse_lenient_number(extract_group("₹ ?([0-9,]+) ?per sqft", text))
        or price / area
    )
    monthly_rent = max(by_portal(25000, 20000), area * by_portal(35, 32))
    cities = {"pune": "Pune", "mumbai": "Mumbai", "bangalore": "Bangalore"}
    cities |= {"bengaluru": "Bangalore", "gurgaon": "Gurgaon", "gurugram": "Gurgaon"}
    cities |= {"noida": "Noida"}
    is_ready = "ready to move" in text.lower()
    return card | {
        "title": title,
        "locality": locality,
        "zone": zone,
        "city": lookup_by_keyword(text, cities),
        "property_title": title or zone,
        "property_status": status or "Unknown",
        "transaction_type": transaction_type,
        "declaration_type": f"Portal {by_portal('A', 'B')} {transaction_type}",
        "price_current": price,
        "area_sqft": area,
        "area_estimated": not parsed_area,
        "price_psf_current": price_psf,
        "price_psf_12m_ago": price_psf * by_portal(0.92, 0.91),
        "rental_yield": price and round(monthly_rent * 12 / price * 100 * 100) / 100,
        "rental_absorption": (
            by_portal(85.0, 82.0) if is_ready else by_portal(68.0, 67.0)
        ),
        "listing_density": listing_count or 1.0,
        "search_volume": listing_count,
    }


def parse_notice(notice):
    text, url = notice["full_text"], notice["url"]
    ward = extract_group(r"ward ?no\.? ?([0-9]+[a-z]?)", text)
    zone_patterns = (
        "zone ?([a-z])",
        "sector ?([0-9]+[a-z]?)",
        "locality ?[:-] ?([a-z0-9 &-]+)",
    )
    text_zone = next(
        filter(
            None,
            [ward and f"Ward {ward}", *(extract_group(p, text) for p in zone_patterns)],
        ),
        "",
    )
    filename_words = re.sub(
        "[-_]", " ", urlsplit(url).path.rpartition("/")[2].replace(".pdf", "")
    ).split()
    declaration_types = (
        "metro road sewage drainage policy zoning tender notification notice".split()
    )
    declaration_types = {word: word.title() for word in declaration_types} | {
        "zoning": "Land Use Change"
    }
    impact_scores = {
        "metro": 95,
        "tender": 92,
        "road": 90,
        "land use": 89,
        "zoning": 88,
        "policy": 85,
    }
    impact_scores |= {"sewer": 84, "sewage": 84, "water": 80, "drain": 78, "notice": 76}
    impact_scores |= {"notification": 76, "ward": 70, "": 60}
    cities = dict.fromkeys(("delhi", "mcd", "ndmc", "ncr"), "Delhi NCR") | {
        "pune": "Pune"
    }
    return notice | {
        "source_url": url,
        "record_no": 1,
        "zone": text_zone or " ".join(filename_words).title() or "Municipal Zone",
        "zone_from": "text" if text_zone else "url" if filename_words else "none",
        "city": lookup_by_keyword(f"{text} {url}", cities),
        "declaration_type": lookup_by_keyword(
            text, declaration_types, "Municipal Declaration"
        ),
        "infra_impact_score": float(
            max(v for word, v in impact_scores.items() if word in text.lower())
        ),
        "announced_date": extract_group(r"\b((?:[0-9]{1,2}[/-]){2}[0-9]{2,4})\b", text)
        or "2026-04-20",
        "lat": parse_number(
            extract_group("lat(?:itude)? ?[:=] ?([0-9.]+)", text), 28.6139
        ),
        "lon": parse_number(
            extract_group("lon(?:gitude)? ?[:=] ?([0-9.]+)", text), 77.209
        ),
    }


def read_fetch(fetch):
    """Return the fetch with its page text, rows, cards and records. Unusable fetches have none."""
    kind = fetch["source_kind"]
    html = fetch.pop("html")
    fetch |= {"source_url": fetch["url"]}
    if fetch["http_status"] is None or fetch["http_status"] >= 400 or html is None:
        return fetch | {"usable": False, "rows": [], "cards": [], "records": []}
    root = parse_html(html)
    rows, cards, extracted, listing_count = [], [], [], None
    if kind in ("municipal", "listing"):
        rows = [fetch | row for row in extract_table_rows(root)]
        extracted = filter(
            None, map(declaration_in if kind == "municipal" else rate_in, rows)
        )
    elif kind in ("portal_a", "portal_b"):
        is_portal_a = kind == "portal_a"
        listing_count = extract_listing_count(root.text, is_portal_a)
        cards = [
            fetch | parse_card(card, is_portal_a, listing_count)
            for card in extract_cards(root, is_portal_a)
        ]
        extracted = [card for card in cards if card["zone"] is not None]
    records = [
        record | {"record_no": record_no}
        for record_no, record in enumerate(extracted, 1)
    ]
    page = {"usable": True, "page_text": root.text, "listing_count": listing_count}
    return fetch | page | {"rows": rows, "cards": cards, "records": records}


def parse_csv_records(text):
    """Parse CSV text into its header and a list of records keyed by column name."""
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, [
        dict(reversed(list(zip(header, [*r, *[None] * len(header)])))) for r in records
    ]


class ExpectedExtraction:
    """Expected extraction results for a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cached_property
    def fetches(self):
        fetches = map(read_fetch, read_table_rows(self.data_dir, "portal_pages"))
        return sorted(
            fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )

    @cached_property
    def notices(self):
        return [
            parse_notice(notice)
            for notice in run_reference_sql(self.data_dir, "notice_texts")
        ]

    @cached_property
    def sources(self):
        return run_reference_sql(self.data_dir, "config_sources")

    @cached_property
    def landings(self):
        """Fetches and notices grouped by (source kind, URL), oldest first."""
        landings = defaultdict(list)
        for fetch in self.fetches:
            landings[fetch["source_kind"], fetch["url"]].append(fetch)
        notices_by_key = {
            (notice["url"], notice["fetched_at"]): [notice] for notice in self.notices
        }
        pages = read_table_rows(self.data_dir, "notice_pages")
        for url, fetched_at in sorted(
            {(page["url"], page["fetched_at"]) for page in pages}
        ):
            records = notices_by_key.get((url, fetched_at), [])
            landing = {
                "fetched_at": fetched_at,
                "usable": bool(records),
                "records": records,
            }
            landings["municipal_pdf", url].append(landing)
        return dict(landings)

    def items(self, field, *kinds):
        return [
            i
            for fetch in self.fetches
            if fetch["source_kind"] in kinds
            for i in fetch[field]
        ]

    def ingested(self, *kinds):
        return [
            record | source | {"city": record["city"] or source["default_city"]}
            for source in self.sources
            if source["source_kind"] in kinds
            for landing in self.landings.get(
                (source["source_kind"], source["url"]), []
            )[-1:]
            for record in landing["records"]
        ]
