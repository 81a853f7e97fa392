"""Column expressions for extracting the polymorphic values of knowledge-graph statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.documents import as_text, get_text_at_path

_CLAIMS_TYPE = (
    "map<string,array<struct<mainsnak:struct<datavalue:struct<value:variant>>>>>"
)

# Fields that can hold an object's value, in order of precedence. All take precedence over `amount`.
_TEXT_FIELDS = ("id", "text", "time")


def values_by_property(claims: Column) -> Column:
    """Convert an entity's claims variant into a map from property to statement values."""
    claims_map = claims.try_cast(_CLAIMS_TYPE)
    return F.transform_values(
        claims_map, lambda _, statements: statements["mainsnak"]["datavalue"]["value"]
    )


def has_value(value: Column) -> Column:
    return F.isnotnull(value) & ~F.is_variant_null(value)


def text_value(value: Column) -> Column:
    """Return the first populated text field, or the value itself if it is a string; otherwise null."""
    return F.coalesce(
        *(_get_text_field(value, name) for name in _TEXT_FIELDS), as_text(value)
    )


def money_value(value: Column) -> Column:
    """Return a struct of `amount` and `unit` (the last URL segment), or null for other value types."""
    amount = _get_text_field(value, "amount")
    unit = F.substring_index(_get_text_field(value, "unit"), "/", -1)
    is_money = F.isnotnull(amount) & F.isnull(text_value(value))
    return F.when(is_money, F.struct(amount.alias("amount"), unit.alias("unit")))


def value_shape(value: Column) -> Column:
    """Return the name of the field holding the value, falling back to 'string', 'other' or 'none'."""
    field_matches = (
        F.when(F.isnotnull(_get_text_field(value, name)), name)
        for name in (*_TEXT_FIELDS, "amount")
    )
    fallback = (
        F.when(F.isnotnull(as_text(value)), "string")
        .when(has_value(value), "other")
        .otherwise("none")
    )
    return F.coalesce(*field_matches, fallback)


def _get_text_field(value: Column, name: str) -> Column:
    return get_text_at_path(value, f"$.{name}")
