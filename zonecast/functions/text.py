"""String expressions for text cleaning, keyword matching and regex extraction."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

KeywordRules = Sequence[tuple[Sequence[str], str | float]]


def clean_text(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    # Single spaces are by far the most common case, so skip them to avoid needless replacements.
    return trim(regexp_replace(text, rf"{WHITE_SPACE}(?:{WHITE_SPACE}++|(?<! ))", " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    # In a conditional branch, `nullif` would evaluate `text` twice, and it is often a regex search.
    return get(array_remove(array(text), ""), 0)


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or return null if there is none."""
    return null_if_empty(regexp_extract(text, pattern, group))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def match_first_rule(text: Column, rules: KeywordRules) -> Column:
    """Return the value of the first (keywords, value) rule with a keyword in the text, or null."""
    return coalesce(
        *(when(contains_any(text, keywords), value) for keywords, value in rules)
    )


def title_case(text: Column) -> Column:
    """Convert to title case, treating any non-letter as a word boundary.

    `initcap` starts a word only after a space, which would turn 'annexe2b' into 'Annexe2b'.
    """
    words = transform(
        split(text, r"(?<!\p{L})(?=\p{L})"),
        lambda word: concat(upper(left(word, lit(1))), lower(substr(word, lit(2)))),
    )
    return array_join(words, "")


def url_file_name(url: Column) -> Column:
    """Extract the last segment of the URL path. Unlike `parse_url`, this accepts malformed URLs."""
    path = regexp_extract(
        url, r"\A(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )
    return substring_index(path, "/", -1)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted, comma-separated string of the names whose condition is true."""
    return concat_ws(
        ", ", *(when(conditions[name], name) for name in sorted(conditions))
    )
