"""Registry of all predefined queries, keyed by name."""

import inspect

from pricehorizon.plans import (
    bars,
    boosting,
    design,
    exploration,
    features,
    feeds,
    files,
    forecast_log,
    forecasts,
    linear,
    streams,
)

_QUERY_MODULES = (
    feeds,
    files,
    features,
    exploration,
    bars,
    forecast_log,
    design,
    linear,
    streams,
    boosting,
    forecasts,
)

QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
