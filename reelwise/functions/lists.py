"""Helpers for array columns and conversions between arrays and strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ", "

# A whitespace-delimited token of ASCII digits, short enough to fit in a long.
_INTEGER_TOKEN = r"(?<!\S)\d{1,18}(?!\S)"


def first_element(values: Column | str) -> Column:
    """Return the first element, or null for a null or empty array."""
    return F.get(values, 0)


def fill_null_tags(tags: Column | str, sentinel: str) -> Column:
    """Replace a null array with `[sentinel]`."""
    return F.coalesce(tags, F.array(F.lit(sentinel)))


def join_tags(tags: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    return F.array_join(tags, separator)


def split_tags(text: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    """Split on the literal `separator`, keeping empty strings."""
    return F.split(text, re.escape(separator))


def translate_tags(tags: Column | str, translations: Mapping[str, str]) -> Column:
    """Map each tag through `translations`, dropping unmapped tags."""
    lookup_map = F.map_from_arrays(
        text_array(translations), text_array(translations.values())
    )
    return F.array_compact(
        F.transform(tags, lambda tag: F.try_element_at(lookup_map, tag))
    )


def extract_int_tokens(text: Column | str) -> Column:
    """Extract whitespace-delimited integers, e.g. '3 wins & 1,200 votes' gives [3]."""
    return F.regexp_extract_all(text, F.lit(_INTEGER_TOKEN), 0).cast("array<bigint>")


def array_to_columns(
    values: Column, names: Sequence[str], fill_value: int = 0
) -> dict[str, Column]:
    """Map `names` to the leading array elements, using `fill_value` for missing or null elements."""
    return {
        name: F.coalesce(F.get(values, pos), F.lit(fill_value))
        for pos, name in enumerate(names)
    }


def text_array(values: Iterable[str]) -> Column:
    """Build an array<string> literal that keeps its type when empty."""
    return F.lit(list(values)).cast("array<string>")


def long_array(numbers: Iterable[int]) -> Column:
    """Build an array<bigint> literal in a single JVM call, regardless of its length."""
    return F.expr(
        f"cast(array({', '.join(f'{number}L' for number in numbers)}) as array<bigint>)"
    )
