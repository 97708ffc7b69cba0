"""Keyed replacement of stored rows by incoming rows (upserts as set operations)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def append_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union all aligned by column name; columns missing on one side become null."""
    return a.unionByName(b, allowMissingColumns=True)


def replace_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not incoming, plus every incoming row.

    Applying the same incoming rows twice gives the same result as once.
    """
    incoming_keys = incoming.select(*keys).distinct()
    kept = stored.join(incoming_keys, list(keys), "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))
