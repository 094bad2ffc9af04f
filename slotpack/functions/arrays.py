"""Array expressions for 31-slot packed rows, all built-in higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotpack.spec import SLOTS


def slot_spine() -> Column:
    """The integers 0..30 as an array<int>."""
    return F.sequence(F.lit(0), F.lit(SLOTS - 1))


def lookup_array(slot_map: Column, field: str, dtype: str) -> Column:
    """A 31-slot array read from a slot -> struct map; absent slots hold zero."""
    zero = F.lit(0.0 if dtype == "double" else 0).cast(dtype)
    return F.transform(
        slot_spine(),
        lambda s: F.coalesce(F.try_element_at(slot_map, s)[field].cast(dtype), zero),
    )


def array_total(arr: Column | str, dtype: str = "bigint") -> Column:
    """Sum of all elements of an array, typed as ``dtype``."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    zero = F.lit(0.0 if dtype == "double" else 0).cast(dtype)
    return F.aggregate(arr, zero, lambda acc, x: acc + F.coalesce(x.cast(dtype), zero))


def count_positive(arr: Column | str) -> Column:
    """Number of elements above zero, as int."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.size(F.filter(arr, lambda x: x > 0)).cast("int")


def flags_from_counts(counts: Column | str) -> Column:
    """array<int> of 1 where the count is above zero, else 0."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    return F.transform(counts, lambda n: F.when(n > 0, F.lit(1)).otherwise(F.lit(0)))


def format_series(arr: Column | str, dtype: str) -> Column:
    """Join an array into 'a,b,c': integers plain, doubles with two decimals.

    Doubles are rounded half-up to two places and printed without exponent
    or grouping, with a leading '-' for negatives.
    """
    arr = F.col(arr) if isinstance(arr, str) else arr
    if dtype == "double":
        text = F.transform(arr, lambda x: F.round(x, 2).cast("decimal(38,2)").cast("string"))
    else:
        text = F.transform(arr, lambda x: x.cast("string"))
    return F.array_join(text, ",")


def parse_series(text: Column | str, dtype: str) -> Column:
    """Split 'a,b,c' back into a typed array."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, ",").cast(f"array<{dtype}>")
