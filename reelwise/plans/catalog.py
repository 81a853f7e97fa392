"""Build the film catalog from the entity table and report on dropped data."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import earliest_date, repair_date, repair_kind
from reelwise.functions.lists import first_element
from reelwise.functions.money import amount_exceeds, parse_amount
from reelwise.sources.schemas import (
    CATALOG_SCHEMA,
    ENTITIES_SCHEMA,
    INT,
    TEXT,
    make_struct_type,
)

TITLE_PREFIX = "tt"
BAD_DATES_SCHEMA = make_struct_type(id=TEXT, pos=INT, raw=TEXT)


def is_title() -> Column:
    """Check whether an entity's first IMDb id identifies a title rather than, for example, a person."""
    return first_element("imdb_id").startswith(TITLE_PREFIX)


def _catalog_conditions() -> dict[str, Column]:
    """Return the catalog filter conditions in evaluation order, keyed by failure reason."""
    return {
        "no_imdb_id": F.isnotnull("imdb_id"),
        "not_a_title": is_title(),
        "no_genre": F.isnotnull("genre"),
        "no_enwiki_title": F.isnotnull("enwiki_title"),
        "no_ratings_id": F.isnotnull("rotten_tomatoes_id"),
    }


def is_catalog_film() -> Column:
    return reduce(and_, _catalog_conditions().values())


def catalog_columns() -> list[Column]:
    """Return the expressions that map an entity to a catalog row. Arrays mapped to scalars use their first element."""
    derived_columns = {
        "wikidata_id": F.col("id"),
        "publication_date": earliest_date("publication_date"),
        "made_profit": amount_exceeds(
            first_element("box_office")["amount"], first_element("cost")["amount"]
        ),
    }

    def resolve_column(name: str) -> Column:
        if name in derived_columns:
            return derived_columns[name]
        return (
            F.col(name)
            if CATALOG_SCHEMA[name] == ENTITIES_SCHEMA[name]
            else first_element(name)
        )

    return [resolve_column(name).alias(name) for name in CATALOG_SCHEMA.names]


def build_catalog(entities: DataFrame) -> DataFrame:
    """Build the catalog from titles that have a genre, an English Wikipedia page and a Rotten Tomatoes id."""
    return entities.filter(is_catalog_film()).select(catalog_columns())


def catalog_funnel(entities: DataFrame) -> DataFrame:
    """Count entities by the first catalog condition they fail, or as 'kept' if they pass all of them."""
    failure_reasons = (
        F.when(~condition, reason)
        for reason, condition in _catalog_conditions().items()
    )
    counts = entities.groupBy(
        F.coalesce(*failure_reasons, F.lit("kept")).alias("outcome")
    ).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "percent", F.col("n") * 100.0 / counts.agg(F.sum("n")).scalar()
    )


def get_date_repairs(entities: DataFrame) -> DataFrame:
    """Return each raw publication timestamp with its repair type, repaired date and entity's earliest date."""
    raw = F.col("raw")
    return (
        entities.withColumn("earliest", earliest_date("publication_date"))
        .select("id", "earliest", F.posexplode("publication_date").alias("pos", "raw"))
        .select(
            "id",
            "pos",
            raw,
            repair_kind(raw).alias("repair"),
            repair_date(raw).alias("repaired"),
            "earliest",
        )
    )


def unrepairable_dates(entities: DataFrame) -> DataFrame:
    """Return the publication timestamps of catalog films that cannot be repaired into a valid date."""
    repairs = get_date_repairs(entities.filter(is_catalog_film()))
    return repairs.filter("repaired IS NULL").select(BAD_DATES_SCHEMA.names)


def compute_profit_flags(entities: DataFrame) -> DataFrame:
    """Compare each entity's first box office and cost amounts. `same_unit` flags matching currencies."""
    revenue = first_element("box_office")
    cost = first_element("cost")
    return (
        entities.filter("box_office IS NOT NULL OR cost IS NOT NULL")
        .select(
            "id",
            parse_amount(revenue["amount"]).alias("revenue"),
            parse_amount(cost["amount"]).alias("outlay"),
            (revenue["unit"] == cost["unit"]).alias("same_unit"),
        )
        .selectExpr(
            "id", "revenue", "outlay", "revenue > outlay AS made_profit", "same_unit"
        )
    )


def diff_catalogs(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return each film's latest row with its `change` type: 'added', 'removed', 'changed' or 'unchanged'."""
    before_df, after_df = (
        films.select("wikidata_id", F.struct(*new_catalog.columns).alias(name))
        for name, films in (("before", old_catalog), ("after", new_catalog))
    )
    change = """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                     WHEN before = after THEN 'unchanged' ELSE 'changed' END AS change"""
    joined_df = before_df.join(after_df, "wikidata_id", "full")
    return joined_df.selectExpr("coalesce(after, before) AS film", change).select(
        "film.*", "change"
    )
