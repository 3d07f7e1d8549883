"""Reference SQL definitions by query name, for the catalog queries that have one."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

from tillwatch.catalog import QUERIES


def _definition(name: str) -> str | None:
    module = f"{QUERIES[name].__module__.rpartition('.')[0]}.definitions"
    return find_spec(module) and getattr(
        import_module(module), f"{name.upper()}_SQL", None
    )


DEFINITIONS = {name: sql for name in QUERIES if (sql := _definition(name))}
