"""Extract the main text of web pages using content paths learned per host.

Scoring a page in isolation is unreliable, for example when the comments are longer than the
article. Since pages on a site share templates, each page votes for the path of its highest-scoring
container, normalized to tags and classes with numbers masked. Pages are then parsed again and their
text is extracted using the paths that won the majority vote for their host.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
)

from zonecast.llm.batches import make_text_udf, text_or_empty
from zonecast.llm.page_outline import PageOutline
from zonecast.plans.lookup import Lookup
from zonecast.plans.ordered import top_n_per_key
from zonecast.plans.staging import stage

_MIN_VOTES = 2
# Maximum number of content paths attached to each page as an array. Hosts with more paths fall back
# to a join on host and path, which gives the same result.
_MAX_LISTED_PATHS = 32
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)"


def _extract_host() -> Column:
    return regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host")


def _rank_paths_batch(htmls: pa.Array) -> pa.Array:
    paths = [list(PageOutline(html).containers()) for html in htmls.to_pylist()]
    return pa.array(paths, pa.list_(pa.string()))


def page_text(html: str, paths: Sequence[str] | None = None) -> str:
    """Extract text from the first matching path, falling back to the highest-scoring container."""
    outline = PageOutline(html)
    containers = outline.containers()
    path = next(filter(containers.__contains__, [*(paths or ()), *containers]), None)
    return outline.text(containers[path]) if path else ""


def _extract_text_batch(pages: pa.StructArray) -> pa.Array:
    return pa.array([page_text(**page) for page in pages.to_pylist()], pa.string())


def _ranked_paths_column() -> Column:
    rank_paths_udf = make_text_udf(lambda: _rank_paths_batch, "array<string>")
    return rank_paths_udf(text_or_empty("html")).alias("ranked")


def learn_content_paths(pages: DataFrame) -> DataFrame:
    """Return `host`, `path` and vote `share` for paths ranked first on most pages containing them."""
    page_rankings = pages.select(_extract_host(), _ranked_paths_column()).filter(
        "host != ''"
    )
    votes = page_rankings.select("host", posexplode("ranked").alias("rank", "path"))
    n_votes = count_if(col("rank") == 0)
    vote_counts = votes.groupBy("host", "path").agg(
        n_votes.alias("n_votes"), (n_votes / (count("*") + 0.5)).alias("share")
    )
    return vote_counts.filter(f"n_votes >= {_MIN_VOTES} AND share > 0.5").drop(
        "n_votes"
    )


def _join_best_path(pages: DataFrame, content_paths: DataFrame) -> DataFrame:
    """Join on each page's own paths and set `paths` to the one with the highest vote share."""
    layout_hash = sha2(to_json(struct("host", array_sort("ranked"))), 256)
    parsed_pages = stage(
        pages.select("*", _ranked_paths_column()).withColumn("layout", layout_hash)
    )
    layout_paths = parsed_pages.select(
        "host", "layout", explode("ranked").alias("path")
    ).distinct()
    best_path = array(F.min(struct(-col("share"), "path"))["path"]).alias("paths")
    best_by_layout = (
        Lookup(content_paths, ["host", "path"])
        .attach(layout_paths)
        .groupBy("layout")
        .agg(best_path)
    )
    return (
        Lookup(best_by_layout, ["layout"])
        .attach(parsed_pages.drop("ranked"), "left")
        .drop("layout")
    )


def _with_candidate_paths(pages: DataFrame, content_paths: DataFrame) -> DataFrame:
    """Add a `paths` column with each page's candidate paths, ordered by descending vote share."""
    top_paths = top_n_per_key(
        content_paths, ["host"], [desc("share"), "path"], _MAX_LISTED_PATHS + 1
    )
    sorted_paths = sort_array(collect_list(struct("place", "path")))
    paths_by_host = Lookup(
        top_paths.groupBy("host").agg(sorted_paths["path"].alias("paths")), ["host"]
    )
    pages_with_paths = paths_by_host.attach(pages, "left")
    exceeds_limit = get("paths", _MAX_LISTED_PATHS).isNotNull()
    if paths_by_host.table.filter(exceeds_limit).isEmpty():
        return pages_with_paths
    overflow_pages = _join_best_path(
        pages_with_paths.filter(exceeds_limit).drop("paths"), content_paths
    )
    return pages_with_paths.filter(~exceeds_limit).unionByName(overflow_pages)


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, with one block per line.

    Paths are learned from `pages` unless precomputed `content_paths` are provided. Ties in vote
    share are broken by path name. Null, empty or boilerplate-only `html` produces empty text. Pages
    without a host or a matching content path fall back to their own container scores. Duplicate
    rows each cast a vote and produce an output row. Other columns are ignored.
    """
    content_paths = (
        stage(learn_content_paths(pages)) if content_paths is None else content_paths
    )
    pages_with_paths = _with_candidate_paths(
        pages.select("page_id", "url", text_or_empty("html"), _extract_host()),
        content_paths,
    )
    text = make_text_udf(lambda: _extract_text_batch, "string")(struct("html", "paths"))
    return pages_with_paths.select("page_id", "url", text.alias("text"))
