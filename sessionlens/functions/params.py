"""Lookups in parameter bags (``array<struct<key, value<string, int, double>>>``).

A bag may hold a key several times, in any slot.  A lookup names the key and
the slot: it takes the *first* entry with that key, in bag order, and reads
only the named slot, so a value sent as an integer is NULL to a string lookup
and the other way round.  The lookup is ``array_position`` on the key array
plus ``get``, both code-generated, instead of a lambda ``filter`` that would be
interpreted per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value", "double_value")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_entry_value(params, key: str, slot: str) -> Column:
    if slot not in SLOTS:
        raise ValueError(f"unknown slot {slot!r}; expected one of {SLOTS}")
    bag = _col(params)
    position = F.array_position(bag["key"], F.lit(key))
    # array_position is 1-based and 0 when absent; get(-1) is NULL.
    return F.get(bag, position - F.lit(1))["value"][slot]


def string_param(params, key: str) -> Column:
    """String slot of the first entry keyed ``key``; NULL when absent."""
    return _first_entry_value(params, key, "string_value")


def int_param(params, key: str) -> Column:
    """Integer slot of the first entry keyed ``key``; NULL when absent."""
    return _first_entry_value(params, key, "int_value")


def double_param(params, key: str) -> Column:
    """Double slot of the first entry keyed ``key``; NULL when absent."""
    return _first_entry_value(params, key, "double_value")


def param_count(params, key: str) -> Column:
    """How many entries of the bag carry ``key`` (0 for a NULL bag)."""
    keys = _col(params)["key"]
    return F.coalesce(F.size(keys) - F.size(F.array_remove(keys, F.lit(key))), F.lit(0))


def scalar_param(params, key: str, slot: str = "string_value", strict: bool = False) -> Column:
    """One slot of the entry keyed ``key``.

    Non-strict, it is the first entry's slot.  Strict, a bag holding the key
    more than once fails the query with an error instead of picking one.
    """
    value = _first_entry_value(params, key, slot)
    if not strict:
        return value
    return F.when(
        param_count(params, key) > 1,
        F.raise_error(F.lit(f"parameter '{key}' occurs more than once in one bag")),
    ).otherwise(value)
