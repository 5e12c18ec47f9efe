"""Commands for training, promoting and serving models."""

from __future__ import annotations

import argparse
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from eventweir.cli.common import (
    AddCommand,
    Arguments,
    open_warehouse,
    read_input,
    report_result,
    utc_time,
)
from eventweir.models.fitting import CRITERIA, TreeSettings
from eventweir.models.promotion import PROMOTED, Criteria, promote
from eventweir.models.registry import CHAMPION, SERVED_MODEL, describe_registry
from eventweir.models.rollback import roll_back
from eventweir.plans.scoring import SOURCES, score_requests
from eventweir.plans.staged_training import STAGES, StagedTrainingRun
from eventweir.plans.training import TrainingSettings, train
from eventweir.sources.warehouse import open_tables
from eventweir.tables import SCORE_REQUESTS


def add_commands(add_command: AddCommand) -> None:
    _add_training_options(add_command("train", _train))

    parser = add_command("stage", _stage)
    parser.add_argument(
        "run_folder", help="where the stages of this run keep their files"
    )
    parser.add_argument("stage", choices=[*STAGES, "all"])
    parser.add_argument(
        "--min-rows", type=int, help="the gate rejects a smaller training set"
    )
    parser.add_argument(
        "--max-class-share",
        type=float,
        help="the gate rejects a greater share of one target",
    )
    _add_training_options(parser)

    parser = add_command("promote", _promote)
    parser.add_argument("--decided-by", required=True)
    parser.add_argument("--model-name", default=SERVED_MODEL)
    parser.add_argument("--version", help="default: the candidate")
    parser.add_argument(
        "--force",
        action="store_true",
        help="promote even if the criteria fail; the audit says so",
    )
    for criterion in fields(Criteria):
        parser.add_argument(
            f"--{criterion.name.replace('_', '-')}",
            type=float,
            help=f"default: {criterion.default}",
        )

    parser = add_command("rollback", _rollback)
    parser.add_argument("models", nargs="+", metavar="MODEL")
    parser.add_argument("--decided-by", required=True)

    add_command("registry", _show_registry)

    parser = add_command("score", _score)
    parser.add_argument("requests", help="a Parquet table of requests")
    parser.add_argument("--model-name", default=SERVED_MODEL)
    parser.add_argument("--alias", default=CHAMPION)
    parser.add_argument(
        "--sources", nargs="+", choices=SOURCES, help="default: all requests"
    )
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="without a fitting model, answer with errors",
    )


def _train(spark: SparkSession, arguments: Arguments) -> int:
    """Train a decision tree and register it as the candidate."""
    return report_result(
        train(open_warehouse(spark, arguments), _training_settings(arguments)).summary()
    )


def _stage(spark: SparkSession, arguments: Arguments) -> int:
    """Run one of the six training stages, or all incomplete stages."""
    pipeline = StagedTrainingRun(
        open_warehouse(spark, arguments),
        arguments.run_folder,
        _training_settings(arguments),
    )
    return report_result(
        pipeline.run_all()
        if arguments.stage == "all"
        else pipeline.run(arguments.stage)
    )


def _promote(spark: SparkSession, arguments: Arguments) -> int:
    """Promote a model version to champion if it meets the promotion criteria."""
    decision = promote(
        open_warehouse(spark, arguments),
        arguments.decided_by,
        model_name=arguments.model_name,
        version=arguments.version,
        force=arguments.force,
        criteria=_from_arguments(Criteria, arguments),
    )
    return report_result(decision.asDict(), accepted=decision.outcome in PROMOTED)


def _rollback(spark: SparkSession, arguments: Arguments) -> int:
    """Restore each given model's previous champion and rescore requests served by the rolled-back version."""
    entries = roll_back(
        open_warehouse(spark, arguments), arguments.decided_by, arguments.models
    ).collect()
    return report_result(
        [entry.asDict() for entry in entries],
        accepted=len(entries) == len(set(arguments.models)),
    )


def _show_registry(spark: SparkSession, arguments: Arguments) -> int:
    """Show every model's candidate and champion."""
    return report_result(describe_registry(open_tables(spark, arguments.folder)))


def _score(spark: SparkSession, arguments: Arguments) -> int:
    """Run batch scoring on a table of requests."""
    counts = score_requests(
        open_warehouse(spark, arguments),
        read_input(spark, arguments.requests, SCORE_REQUESTS),
        arguments.model_name,
        arguments.alias,
        sources=arguments.sources,
        strict=not arguments.lenient,
    )
    return report_result(counts)


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=utc_time, help="use only the labels up to this time"
    )
    parser.add_argument(
        "--max-rows",
        type=int,
        help="use only this many of the newest labels; default: all",
    )
    parser.add_argument("--criterion", choices=CRITERIA)
    for option in ("--seed", "--max-depth", "--min-samples-leaf", "--max-bins"):
        parser.add_argument(option, type=int)
    for option in ("--validation-fraction", "--test-fraction"):
        parser.add_argument(option, type=float)
    parser.add_argument("--model-name")
    parser.add_argument("--git-sha", help="the commit to tag the version with")


def _training_settings(arguments: Arguments) -> TrainingSettings:
    return _from_arguments(
        TrainingSettings, arguments, tree=_from_arguments(TreeSettings, arguments)
    )


def _from_arguments(settings: type, arguments: Arguments, **extra_fields: Any) -> Any:
    """Build a dataclass from the CLI options matching its field names, using defaults for unset options."""
    options = {
        field.name: getattr(arguments, field.name, None) for field in fields(settings)
    }
    return settings(
        **{name: value for name, value in options.items() if value is not None},
        **extra_fields,
    )
