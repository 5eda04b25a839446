"""Categorical recoding expressions.  All matching is exact and case-sensitive."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _grouped(mapping: Mapping[str, str]) -> dict[str, list[str]]:
    targets: dict[str, list[str]] = {}
    for src, dst in mapping.items():
        targets.setdefault(dst, []).append(src)
    return targets


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map values through `mapping`; unmapped values, NULL included, pass through."""
    c = _col(c)
    out = c
    for dst, srcs in reversed(list(_grouped(mapping).items())):
        out = F.when(c.isin(srcs), F.lit(dst)).otherwise(out)
    return out


def recode_strict(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map values through `mapping`; unmapped values become NULL."""
    c = _col(c)
    out = F.lit(None).cast("string")
    for dst, srcs in reversed(list(_grouped(mapping).items())):
        out = F.when(c.isin(srcs), F.lit(dst)).otherwise(out)
    return out


def nullify_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Values exactly equal to one of `tokens` become NULL."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def collapse(c: Column | str, values: Iterable[str], label: str) -> Column:
    """Merge several categories into one label; other values pass."""
    c = _col(c)
    return F.when(c.isin(list(values)), F.lit(label)).otherwise(c)


def clamp_domain(c: Column | str, allowed: Iterable[str], other: str) -> Column:
    """Keep allowed values; anything else, NULL included, becomes `other`."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(other))


def range_label(key: Column | str, ranges: Iterable[tuple[int, int, str]]) -> Column:
    """Label of the half-open range [low, high) holding `key`, NULL when none does."""
    key = _col(key)
    out = F.lit(None).cast("string")
    for low, high, label in reversed(list(ranges)):
        out = F.when((key >= low) & (key < high), F.lit(label)).otherwise(out)
    return out


def fill_from_ranges(
    c: Column | str, key: Column | str, ranges: Iterable[tuple[int, int, str]], sentinel: str
) -> Column:
    """Where `c` equals the sentinel, take the label of the range holding `key`; no match keeps it.

    A real NULL in `c` is not filled.
    """
    c = _col(c)
    return F.when(c == sentinel, F.coalesce(range_label(key, ranges), F.lit(sentinel))).otherwise(c)


def bucketize(
    x: Column | str, bins: Iterable[tuple[float, float, str, int]], default: tuple[str, int]
) -> tuple[Column, Column]:
    """(label, order) of the left-closed bin [low, high) holding numeric `x`; otherwise `default`.

    NULL and values outside every bin take the default, so the caller decides
    how non-numeric text is read (see `to_number`).
    """
    x = _col(x)
    label = F.lit(default[0])
    order = F.lit(default[1])
    for low, high, name, rank in reversed(list(bins)):
        cond = (x >= low) & (x < high)
        label = F.when(cond, F.lit(name)).otherwise(label)
        order = F.when(cond, F.lit(rank)).otherwise(order)
    return label, order
