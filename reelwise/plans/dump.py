"""Parse the lines of a knowledge-graph dump into entities.

A dump is a JSON array with one entity per line and a comma after all but the last. A line is valid
if, without the trailing comma, it is a single complete JSON object with a string id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.documents import as_text, parse_object, get_text_at_path
from reelwise.functions.statements import (
    has_value,
    money_value,
    text_value,
    value_shape,
    values_by_property,
)
from reelwise.operators.frames import repartition_if_small, with_column_evaluated_once
from reelwise.operators.joins import lookup_join
from reelwise.sources.schemas import (
    ENTITIES_SCHEMA,
    MONEY_COLUMNS,
    PROPERTY_COLUMNS,
    TEXT,
    make_struct_type,
)
from reelwise.sources.scratch import materialize

PROBLEMS_SCHEMA = make_struct_type(reason=TEXT, id=TEXT, property=TEXT, text=TEXT)

_MONEY_PROPERTIES = tuple(
    key for key, name in PROPERTY_COLUMNS.items() if name in MONEY_COLUMNS
)


def classify_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse each `line`, adding its `id`, its `verdict` and a `document` with the extra JSON `fields`.

    The verdict is 'entity', 'no_id', 'filler' (brackets and blank lines) or 'malformed'.
    """
    verdict = (
        F.when(F.isnotnull("id"), "entity")
        .when(F.isnotnull("document"), "no_id")
        .when(F.length("line") <= 1, "filler")
        .otherwise("malformed")
    )
    return (
        with_column_evaluated_once(
            repartition_if_small(lines),
            "document",
            parse_object(_strip_trailing_comma(), ["id", *fields]),
        )
        .withColumn("id", as_text(F.col("document.id")))
        .withColumn("verdict", verdict)
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return each line's verdict and, for entities, the number of lines and distinct versions with its id."""
    digest = F.unhex(F.sha2(_strip_trailing_comma(), 256)).alias("digest")
    classified_df = materialize(
        classify_lines(lines).select("line_no", "verdict", "id", digest)
    )
    duplicates = materialize(
        classified_df.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("id_lines"),
            F.count_distinct("digest").alias("id_versions"),
        )
        .filter("id_lines > 1")
    )
    count_exprs = (
        f"IF(id IS NULL, NULL, coalesce({name}, 1)) AS {name}"
        for name in ("id_lines", "id_versions")
    )
    return lookup_join(classified_df.drop("digest"), duplicates, "id").selectExpr(
        "line_no", "verdict", "id", *count_exprs
    )


def extract_statements(lines: DataFrame) -> DataFrame:
    """Return one row per statement with its decoded value, including properties not in `PROPERTY_COLUMNS`."""
    claims = values_by_property(F.col("document.claims"))
    raw = F.col("raw")
    key_columns = ("line_no", "id", "property", "pos")
    return (
        classify_lines(lines, "claims")
        .filter("id IS NOT NULL")
        .select("line_no", "id", F.explode(claims).alias("property", "values"))
        .select("line_no", "id", "property", F.posexplode("values").alias("pos", "raw"))
        .withColumns(
            {
                "shape": value_shape(raw),
                "text": text_value(raw),
                "money": money_value(raw),
            }
        )
        .selectExpr(
            *key_columns, "shape", "coalesce(text, money.amount) AS value", "money.unit"
        )
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Add the entity columns, `revision`, `verdict` and `problems` to each line, without a shuffle.

    `problems` lists the line's validation errors: either the line is invalid, or some of its values
    do not match their column's type. Mismatched values are dropped from the arrays.
    """
    mapped_claims = F.map_filter(
        values_by_property(F.col("document.claims")),
        lambda key, _: key.isin(*PROPERTY_COLUMNS),
    )

    def decode_values(key: Column, values: Column) -> Column:
        is_money = key.isin(*_MONEY_PROPERTIES)
        return F.struct(
            F.when(~is_money, F.array_compact(F.transform(values, text_value))).alias(
                "texts"
            ),
            F.when(is_money, F.array_compact(F.transform(values, money_value))).alias(
                "amounts"
            ),
        )

    def build_property_expr(key: str) -> str:
        values = (
            f"fitting['{key}'].{'amounts' if key in _MONEY_PROPERTIES else 'texts'}"
        )
        return f"IF(size({values}) > 0, {values}, NULL) AS {PROPERTY_COLUMNS[key]}"

    return (
        classify_lines(lines, "lastrevid", "labels", "sitelinks", "claims")
        .withColumn("claims", mapped_claims)
        .withColumn("fitting", F.transform_values("claims", decode_values))
        .withColumn("problems", _detect_problems())
        .withColumn("label", get_text_at_path(F.col("document.labels"), "$.en.value"))
        .withColumn(
            "enwiki_title",
            get_text_at_path(F.col("document.sitelinks"), "$.enwiki.title"),
        )
        .selectExpr(
            *lines.columns,
            "verdict",
            "id",
            "try_cast(document.lastrevid AS long) AS revision",
            "label",
            "enwiki_title",
            *map(build_property_expr, PROPERTY_COLUMNS),
            "problems",
        )
    )


def parse_once(lines: DataFrame) -> DataFrame:
    """Materialize the output of `parse_dump` for reuse, replacing the large `line` column with a short `digest`."""
    return materialize(
        parse_dump(lines).withColumn("digest", F.xxhash64("line")).drop("line")
    )


def extract_entities(parsed_df: DataFrame) -> DataFrame:
    """Return one entity per valid line, keeping duplicates and old revisions."""
    return parsed_df.filter("verdict = 'entity'").select(ENTITIES_SCHEMA.names)


def extract_problems(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invalid line or type mismatch, with the reason and the offending text."""
    return parsed_df.select(F.inline("problems"))


def get_latest_entities(parsed_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate `parse_once(lines)` by id, keeping the highest revision and breaking ties by greatest line text.

    Raw lines are many times larger than parsed entities, so they are not shuffled. The dump is
    reread only if different lines tie on an id's latest revision, and only the tied ids' lines are reparsed.
    """
    valid_df = parsed_df.filter("verdict = 'entity'")
    entity = F.struct(*ENTITIES_SCHEMA.names)
    # Detect ties by comparing the maximum and minimum digest within the latest revision.
    is_tied = F.expr(
        "max(struct(revision, digest)).digest != ~max(struct(revision, ~digest AS d)).d"
    )
    latest_df = materialize(
        valid_df.groupBy("id").agg(
            F.max_by(entity, F.struct("revision")).alias("entity"),
            is_tied.alias("tied"),
        )
    )
    untied_df = latest_df.filter("NOT tied").select("entity.*")
    tied_ids = latest_df.filter("tied").select("id")
    if tied_ids.isEmpty():
        return untied_df
    tied_ids = materialize(tied_ids)
    digests = lookup_join(
        valid_df.select("id", "digest"), tied_ids, "id", "left_semi"
    ).select("digest")
    hashed_lines = lines.select("line", F.xxhash64("line").alias("digest"))
    candidate_lines = lookup_join(
        hashed_lines,
        materialize(digests.distinct()),
        "digest",
        "left_semi",
        keys_like=parsed_df,
    )
    resolved_ties = (
        parse_dump(candidate_lines.select("line"))
        .groupBy("id")
        .agg(F.max_by(entity, F.struct("revision", "line")).alias("entity"))
    )
    return untied_df.union(
        resolved_ties.join(tied_ids, "id", "left_semi").select("entity.*")
    )


def upsert_entities(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert entities by id, replacing entire rows. `outcome` is 'inserted', 'replaced' or 'kept'."""
    existing_ids = existing_df.select("id", F.lit("replaced").alias("outcome"))
    upserted_df = incoming_df.join(existing_ids, "id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged_df = existing_df.join(
        incoming_df.select("id"), "id", "left_anti"
    ).withColumn("outcome", F.lit("kept"))
    return upserted_df.unionByName(unchanged_df)


def _strip_trailing_comma() -> Column:
    # Slice by bytes to avoid counting the characters of a long line.
    return F.expr(
        "IF(endswith(line, ','), string(substring(binary(line), 1, octet_length(line) - 1)), line)"
    )


def _detect_problems() -> Column:
    """Build a line's array of `PROBLEMS_SCHEMA` structs from its `verdict`, `claims` and `fitting` columns."""

    def build_problem(reason: Column, key: Column, text: Column) -> Column:
        return F.struct(
            reason.alias("reason"), "id", key.alias("property"), text.alias("text")
        )

    def has_dropped_values(key: Column, values: Column) -> Column:
        decoded = F.try_element_at("fitting", key)
        return F.size(values) > F.coalesce(
            F.array_size(decoded["texts"]), F.array_size(decoded["amounts"])
        )

    def find_type_mismatches(key: Column, values: Column) -> Column:
        def is_type_mismatch(value: Column) -> Column:
            is_undecodable = F.when(
                key.isin(*_MONEY_PROPERTIES), F.isnull(money_value(value))
            )
            return has_value(value) & is_undecodable.otherwise(
                F.isnull(text_value(value))
            )

        return F.transform(
            F.filter(values, is_type_mismatch),
            lambda v: build_problem(F.lit("misfit_value"), key, F.to_json(v)),
        )

    verdict = F.col("verdict")
    value_problems = F.flatten(
        F.map_values(
            F.transform_values(
                F.map_filter("claims", has_dropped_values), find_type_mismatches
            )
        )
    )
    line_problems = F.array(
        build_problem(verdict, F.lit(None).cast("string"), F.col("line"))
    )
    return F.coalesce(
        F.when(verdict == "entity", value_problems).when(
            verdict != "filler", line_problems
        ),
        F.array(),
    )
