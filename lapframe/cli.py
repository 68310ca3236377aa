"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from lapframe.functions.racing import LAST_TRAINING_SEASON
from lapframe.jobs import collect, prepare, refresh, reports, score, train, workflow
from lapframe.jobs.form_state import update_form
from lapframe.jobs.named_query import write_named_query
from lapframe.models.perceptron import COMPACT, WIDE
from lapframe.racing.features import FeatureOptions
from lapframe.session import build_session
from lapframe.streaming import form, laps, scenarios, season_files
from lapframe.streaming.runner import TriggerConfig

_POSITIONAL_ARG_HELP = {
    "query": "<module>.<function> of lapframe.plans, such as history.top_teams_by_points",
    "data_dir": "folder with the tables that the query reads, each as <name>.parquet",
    "feeds_dir": "folder with the feed tables, each as <name>.parquet",
    "raw": "folder tree of season_*.csv files, or a .parquet archive of their lines",
    "processed_dir": "folder for the cleaned laps, the driver-race table and the quarantine",
    "driver_races": "driver-race table: the CSV folder written by prepare, or a .parquet archive",
    "scenarios": "Parquet table of what-if requests",
    "predictions": "CSV predictions table written by train-classic",
    "model_dir": "folder of the saved network",
    "table_dir": "folder of the stored table",
    "output_dir": "folder for the results",
}


class _OptionGroup(NamedTuple):
    """Argparse flag definitions and a function that maps their parsed values to a job's keyword arguments."""

    flags: dict[str, dict]
    arguments: Callable[[Namespace], dict]


def _boolean_flag(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _build_feature_options(args: Namespace) -> FeatureOptions:
    return FeatureOptions(
        args.last_training_season,
        args.strict_team_form,
        args.impute_sectors,
        args.drop_missing_targets,
    )


_NO_OPTIONS = _OptionGroup({}, lambda args: {})
_SEASON_OPTIONS = _OptionGroup(
    {
        "--seasons": {
            "type": int,
            "nargs": "+",
            "help": "seasons to collect; all by default",
        }
    },
    lambda args: {"seasons": args.seasons},
)
_ROLLUP_OPTIONS = _OptionGroup(
    {
        "--pit-entries-only": _boolean_flag(
            "count a stop once instead of counting its in-lap and out-lap"
        ),
        "--missing-as-rain": _boolean_flag("count laps with unknown rainfall as wet"),
    },
    lambda args: {
        "pit_entries_only": args.pit_entries_only,
        "missing_as_rain": args.missing_as_rain,
    },
)
_SINCE_OPTIONS = _OptionGroup(
    {
        "--since": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "UTC time of the last load",
        }
    },
    lambda args: {"since": args.since},
)
_FEATURE_OPTIONS = _OptionGroup(
    {
        "--last-training-season": {
            "type": int,
            "default": LAST_TRAINING_SEASON,
            "help": "later ones are held out",
        },
        "--strict-team-form": _boolean_flag(
            "compute team form from earlier dates only"
        ),
        "--impute-sectors": _boolean_flag(
            "fill missing sector times with their mean instead of 0"
        ),
        "--drop-missing-targets": _boolean_flag(
            "leave out entries without a finishing position"
        ),
    },
    lambda args: {"options": _build_feature_options(args)},
)
_MODEL_OPTIONS = _OptionGroup(
    {
        **_FEATURE_OPTIONS.flags,
        "--compact": _boolean_flag("train the compact network instead of the wide one"),
    },
    lambda args: {
        "settings": train.ModelSettings(
            _build_feature_options(args), network=COMPACT if args.compact else WIDE
        )
    },
)
_TRIGGER_OPTIONS = _OptionGroup(
    {
        "--interval": {
            "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
        },
        "--files-per-batch": {"type": int, "help": "most input files in one batch"},
    },
    lambda args: {"cadence": TriggerConfig(args.interval, args.files_per_batch)},
)


class _Command(NamedTuple):
    """A subcommand's help summary, job function, positional arguments in command-line order, and options."""

    summary: str
    job: Callable
    operands: Sequence[str]
    options: _OptionGroup = _NO_OPTIONS


_FEED_ARGS = ("feeds_dir", "output_dir")
_TABLE_ARGS = ("feeds_dir", "table_dir")
_DRIVER_RACE_ARGS = ("driver_races", "output_dir")
_SCORING_ARGS = ("scenarios", "driver_races", "model_dir", "output_dir")

COMMANDS = {
    "run": _Command(
        "run or resume every stage from feeds to model comparison",
        workflow.run_workflow,
        _FEED_ARGS,
        _MODEL_OPTIONS,
    ),
    "land": _Command(
        "check the feeds and store them by season", collect.land_feeds, _FEED_ARGS
    ),
    "collect": _Command(
        "join the feeds into season files",
        collect.collect_seasons,
        _FEED_ARGS,
        _SEASON_OPTIONS,
    ),
    "prepare": _Command(
        "clean season files and roll them up",
        prepare.prepare_season_files,
        ("raw", "processed_dir"),
        _ROLLUP_OPTIONS,
    ),
    "roll-up": _Command(
        "store the driver-race table straight from the feeds",
        collect.build_driver_races,
        _TABLE_ARGS,
    ),
    "explore": _Command(
        "write the analysis tables from prepared data",
        reports.write_prepared_report,
        ("processed_dir", "output_dir"),
    ),
    "explore-feeds": _Command(
        "write the analysis tables with the feeds' laps",
        reports.write_exploratory_report,
        ("driver_races", *_FEED_ARGS),
    ),
    "dashboard": _Command(
        "write the history dashboard's tables",
        reports.write_dashboard_tables,
        _DRIVER_RACE_ARGS,
    ),
    "train-classic": _Command(
        "train the linear, forest and boosted models",
        train.train_classic,
        _DRIVER_RACE_ARGS,
        _MODEL_OPTIONS,
    ),
    "network-inputs": _Command(
        "pack the network's inputs",
        train.prepare_network_inputs,
        _DRIVER_RACE_ARGS,
        _FEATURE_OPTIONS,
    ),
    "train-network": _Command(
        "train and save the network",
        train.train_neural,
        ("driver_races", "model_dir", "predictions"),
        _MODEL_OPTIONS,
    ),
    "evaluate": _Command(
        "compare the trained models",
        reports.write_model_evaluation,
        ("predictions", "output_dir"),
    ),
    "score": _Command(
        "answer a table of what-if requests", score.score_scenario_table, _SCORING_ARGS
    ),
    "query": _Command(
        "run a named query and store its result",
        write_named_query,
        ("query", "data_dir", "output_dir"),
    ),
    "refresh-laps": _Command(
        "rewrite the seasons that got new laps",
        refresh.refresh_lap_seasons,
        _TABLE_ARGS,
        _SINCE_OPTIONS,
    ),
    "refresh-driver-races": _Command(
        "roll up changed races again",
        refresh.refresh_driver_races,
        _TABLE_ARGS,
        _SINCE_OPTIONS,
    ),
    "merge-laps": _Command(
        "merge corrections into the current laps",
        refresh.merge_laps,
        _FEED_ARGS,
        _SINCE_OPTIONS,
    ),
    "merge-results": _Command(
        "merge revisions into the current results",
        refresh.merge_results,
        _FEED_ARGS,
        _SINCE_OPTIONS,
    ),
    "update-form": _Command(
        "advance saved form by new entries", update_form, _DRIVER_RACE_ARGS
    ),
    "stream-laps": _Command(
        "append arriving laps with their results",
        laps.start_lap_collection,
        _FEED_ARGS,
        _TRIGGER_OPTIONS,
    ),
    "stream-pace": _Command(
        "keep race pace current", laps.start_race_pace, _FEED_ARGS, _TRIGGER_OPTIONS
    ),
    "stream-weather": _Command(
        "keep laps matched to the weather",
        laps.start_weather_matching,
        _FEED_ARGS,
        _TRIGGER_OPTIONS,
    ),
    "stream-form": _Command(
        "keep all-time form current",
        form.start_form_totals,
        _FEED_ARGS,
        _TRIGGER_OPTIONS,
    ),
    "stream-season-files": _Command(
        "clean season files as they land",
        season_files.start_season_file_ingest,
        ("raw", "output_dir"),
        _TRIGGER_OPTIONS,
    ),
    "stream-scores": _Command(
        "answer requests as they arrive",
        scenarios.start_scenario_scoring,
        _SCORING_ARGS,
        _TRIGGER_OPTIONS,
    ),
}


def parse_command(argv: Sequence[str] | None) -> tuple[Callable, dict]:
    """Parse ``argv`` and return the selected job and its keyword arguments, excluding the Spark session."""
    parser = ArgumentParser(
        prog="lapframe", description="Motor-racing analytics and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        description = command.job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=command.summary, description=description
        )
        for arg_name in command.operands:
            subparser.add_argument(arg_name, help=_POSITIONAL_ARG_HELP[arg_name])
        for flag, definition in command.options.flags.items():
            subparser.add_argument(flag, **definition)

    args = parser.parse_args(argv)
    command = COMMANDS[args.command]
    return command.job, {
        name: getattr(args, name) for name in command.operands
    } | command.options.arguments(args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion."""
    job, job_kwargs = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapframe").setLevel(logging.INFO)
    result = job(build_session(), **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
