"""Strict parsing of JSON objects in string columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of variants; null unless `text` is exactly one JSON object.

    Variants reject duplicate keys. An object that fails only when its fields are read is therefore
    reserialized with Gson (bundled with Spark), which keeps the last value per key, and parsed again.
    """
    normalized_json = F.try_reflect(
        F.lit("com.google.gson.JsonParser"), F.lit("parseString"), text
    )
    fallback = _evaluate_once(
        normalized_json, lambda json_text: _parse_complete_json(json_text, field_names)
    )
    return F.coalesce(
        _parse_complete_json(text, field_names),
        F.when(F.isnotnull(_parse_complete_json(text, [])), fallback),
    )


def as_text(value: Column) -> Column:
    """Return a variant's string value, or null for other types, which a plain cast would stringify."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_text_at_path(value: Column, path: str) -> Column:
    """Return the string at JSON `path` in a variant, or null if it is missing or not a string."""
    return as_text(F.try_variant_get(value, path, "variant"))


def record_length(columns: Sequence[str]) -> Column:
    """Return the row's character count as compact JSON, including nulls, as a proxy for completeness."""
    return F.length(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})).cast(
        "long"
    )


def _parse_complete_json(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a JSON object, returning null if it is malformed or has trailing content.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by its checksum, and is accepted only if the checksum is the second element.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    fields_ddl = "".join(f"{name}:variant," for name in field_names)
    parsed = F.from_json(
        wrapped_json,
        f"pair array<struct<{fields_ddl}_seal:string>>, fault string",
        _STANDARD_JSON,
    )

    def unwrap_if_valid(result: Column) -> Column:
        pair = result["pair"]
        return F.when(
            F.isnull(result["fault"]) & (F.get(pair, 1)["_seal"] == checksum),
            F.get(pair, 0),
        )

    return _evaluate_once(parsed, unwrap_if_valid)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` via a single-element array so `expr` is evaluated once, however often it is referenced."""
    return F.get(F.transform(F.array(expr), func), 0)
