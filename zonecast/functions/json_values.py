"""Parse hand-written JSON that may contain type mismatches or duplicate keys.

`from_json` with a typed schema rejects the whole document if one member is invalid, and the variant
type rejects duplicate keys. Reading every value as a string avoids both problems, but makes the
string "1" indistinguishable from the number 1, so each string literal is prefixed with a marker
before parsing. These functions operate on such *marked values*; `as_string` and `as_text` strip the
marker as the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

_STRING_MARKER = "~"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column) -> Column:
    """Parse JSON into a map, returning null unless the entire text is one valid object."""
    marked = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    # `from_json` ignores trailing content, so append a sentinel that is the second element only if
    # there is none. Its key has no marker and therefore can't collide with an input key.
    wrapped = concat(lit("["), marked, lit(',{"end":0}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return when(map_contains_key(get(parsed, 1), "end"), get(parsed, 0))


def get_member(members: Column, name: str) -> Column:
    """Return the marked value of the last member with this name, or null if missing or null."""
    matches = F.filter(
        map_entries(members), lambda entry: entry["key"] == _STRING_MARKER + name
    )
    return try_element_at(matches, lit(-1))["value"]


def has_member(members: Column, name: str) -> Column:
    """Check whether the member exists, even if its value is null."""
    return map_contains_key(members, _STRING_MARKER + name)


def as_object(value: Column) -> Column:
    """Parse a marked value into a map of members, or null if it is not an object."""
    return from_json(when(value.startswith("{"), value), "map<string,string>")


def as_array(value: Column) -> Column:
    """Parse a marked value into an array of marked elements, or null if it is not an array."""
    return from_json(when(value.startswith("["), value), "array<string>")


def as_string(value: Column) -> Column:
    """Strip the marker from a string or member name, returning null for other types."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """Strip the marker from a string, leaving other marked values unchanged."""
    return regexp_replace(value, f"^{_STRING_MARKER}", "")
