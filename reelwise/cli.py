"""Command-line interface with one subcommand per job, plus `query` for the built-in queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelwise import queries
from reelwise.jobs import (
    analysis,
    catalog,
    dump,
    end_to_end,
    enrichment,
    studies,
    watch,
)
from reelwise.jobs.stages import DataQualityError
from reelwise.plans.models import StudyResult
from reelwise.session import build_session


def run_query(
    spark: SparkSession, name: str, warehouse: str, output: str | None = None
) -> None:
    """Run a built-in query on a warehouse directory and preview the result or write it as Parquet."""
    result_df = queries.get_queries_by_name()[name](spark, warehouse)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


# Job parameters after the SparkSession become positional CLI arguments, or options if they have defaults.
COMMANDS: dict[str, Callable] = {
    "reshard": dump.reshard_dump,
    "ingest": dump.ingest_dump,
    "upsert": dump.upsert_dump,
    "catalog": catalog.write_catalog,
    "genre-map": catalog.write_genre_map,
    "label-map": catalog.write_label_map,
    "trimmed-label-map": catalog.write_trimmed_label_map,
    "cast-indicators": catalog.write_cast_indicators,
    "extract": catalog.extract_catalog,
    "refresh": catalog.refresh_catalog,
    "fetch-queue": enrichment.write_fetch_queue,
    "store-answers": enrichment.store_answers,
    "details": enrichment.write_details,
    "enrich": enrichment.enrich,
    "analysis": analysis.write_analysis_table,
    "features": analysis.write_feature_table,
    "effects": analysis.write_effect_reports,
    "charts": studies.write_chart_statistics,
    "models": studies.run_model_study,
    "save-model": studies.save_rating_model,
    "export-model": studies.export_rating_model,
    "charts-from-inputs": studies.charts_from_inputs,
    "models-from-inputs": studies.study_from_inputs,
    "report-from-dump": end_to_end.report_from_dump,
    "watch-dump": watch.watch_dump,
    "watch-answers": watch.watch_answers,
    "watch-quota": watch.watch_quota,
    "watch-ratings": watch.watch_ratings,
    "watch-features": watch.watch_features,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Film catalog analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command == "query" and args["name"] not in queries.get_queries_by_name():
        parser.error(
            f"there is no such query; choose from {', '.join(sorted(queries.get_queries_by_name()))}"
        )
    try:
        result = COMMANDS[command](
            spark or build_session(f"reelwise {command}"), **args
        )
    except DataQualityError as error:
        parser.exit(1, f"reelwise {command}: {error}\n")
    if isinstance(result, StudyResult):
        result.scores.show()
        result.grid.filter("is_best").show()


def _add_parameter_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
