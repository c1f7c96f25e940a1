"""Small synthetic inputs for the job tests."""

import json
from datetime import datetime, timedelta

MUNICIPAL_CSV = """zone,lat,lon,declaration_type,announced_date,infra_impact_score
North,10,70,Road,15/01/2025,90
North,12,72,Metro,soon,100
South,8,68,Drain,2025-03-02,50
"""
# North ranks highest and South lowest on every signal except undervaluation.
# East has no declarations.
MARKET_CSV = """zone,listing_density,price_psf_current,price_psf_12m_ago,rental_yield,\
rental_absorption,search_volume,lat,notes.txt
South,100,1000,1000,4,60,200,,
East,200,1100,1000,3.3,70,300,,"two
lines"
North,300,1200,1000,2.4,80,400,,
West,tbd,1200,1000,2.4,80,400,,
"""
# Observed ROI depends only on the municipal lead signal.
HISTORY_CSV = """city,zone,municipal_lead_raw,listing_density,rental_absorption,search_volume,\
pricing_velocity,undervaluation_raw,observed_roi_24m
,A,0,0,0,0,0,1,5
,B,0,1,1,1,1,0,5
,C,1,0,0,0,0,0,15
,D,1,1,1,1,1,1,15
"""


def fetch(fetch_id: int, source_kind: str, html: str, url: str | None = None) -> dict:
    return {
        "fetch_id": fetch_id,
        "url": url or source_kind,
        "source_kind": source_kind,
        "fetched_at": datetime(2025, 1, 1) + timedelta(hours=fetch_id),
        "http_status": 200,
        "html": html,
    }


def config(workspace_id: int, **urls_by_kind: list[str]) -> dict:
    source_config = {f"{kind}_urls": urls for kind, urls in urls_by_kind.items()}
    return {"workspace_id": workspace_id, "config_json": json.dumps(source_config)}


def build_rate_table_html(n_rows: int) -> str:
    rows = "".join(
        f"<tr><td>Ward {n}</td><td>1</td><td>2</td></tr>" for n in range(n_rows)
    )
    return f"<table>{rows}</table>"
