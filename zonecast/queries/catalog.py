"""Query registry: the public functions of the modules below, keyed by name in definition order."""

import inspect

from zonecast.queries import (
    extraction,
    incremental,
    loading,
    market,
    places,
    predictions,
    runs,
    scores,
    weights,
)

_MODULES = (
    runs,
    loading,
    extraction,
    scores,
    weights,
    places,
    market,
    incremental,
    predictions,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and inspect.getmodule(function) is module
    if not name.startswith("_")
}
