"""Helpers for column names that come from input data and may contain arbitrary characters."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier so Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    return F.col(quoted(name))


def resolve_name_collisions(
    names: Iterable[str], existing_names: Iterable[str]
) -> dict[str, str]:
    """Map each name to a unique one, adding the first free number on a case-insensitive collision."""
    used_names = {name.lower() for name in existing_names}
    resolved = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        resolved[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(resolved[name].lower())
    return resolved
