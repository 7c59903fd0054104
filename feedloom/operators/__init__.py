"""Reusable DataFrame operators: survivor selection, keys, explode, lookups."""

from feedloom.operators.dedup import keep_first, latest_first
from feedloom.operators.keys import assign_keys
from feedloom.operators.relational import drop_by_keys, explode_children, lookup_keys, row_counts, split_by_keys, union_all

__all__ = [
    "assign_keys",
    "drop_by_keys",
    "explode_children",
    "keep_first",
    "latest_first",
    "lookup_keys",
    "row_counts",
    "split_by_keys",
    "union_all",
]
