"""Fan-out: one input written to several outputs of differing shape and format."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame


@dataclass
class Route:
    """Rows matching ``predicate``, projected by ``select`` and written by ``writer(df, path)``."""

    predicate: Column | None
    select: list
    writer: Callable[[DataFrame, str], None]


def fan_out(df: DataFrame, base: str, routes: Mapping[str, Route]) -> dict[str, DataFrame]:
    """Write each route under ``base/<name>`` and return the routed DataFrames.

    The input is persisted while the routes are written so that it is
    computed once for all of them; pass a materialized input when the returned
    frames will be used afterwards. Each route is its own write, made by the
    route's writer.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = {}
    try:
        for name, r in routes.items():
            part = cached if r.predicate is None else cached.where(r.predicate)
            part = part.select(*r.select)
            r.writer(part, f"{base.rstrip('/')}/{name}")
            out[name] = part
    finally:
        cached.unpersist()
    return out
