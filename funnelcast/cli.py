"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import MODELS
from funnelcast.errors import FunnelcastError
from funnelcast.plans import (
    audits,
    daily,
    evaluation,
    experiments,
    explanations,
    extraction,
    features,
    hindsight,
    merging,
    monitoring,
    monthly,
    preparation,
    promotion,
    reasons,
    releasing,
    scoring,
    storing,
    training,
    tuning,
    variants,
    workflows,
)
from funnelcast.session import build_session
from funnelcast.settings import (
    CALIBRATION_METHODS,
    REUSABLE_OUTPUTS,
    Settings,
    load_settings,
    override,
)
from funnelcast.sources.releases import find_released_outputs
from funnelcast.sources.tables import write_table
from funnelcast.streaming import jobs as streams

log = logging.getLogger(__name__)

_JOB_PARAMETERS = ["spark", "data_dir", "settings"]
_JOB_MODULES = (
    workflows,
    daily,
    extraction,
    storing,
    merging,
    monthly,
    audits,
    preparation,
    features,
    training,
    promotion,
    variants,
    experiments,
    tuning,
    hindsight,
    evaluation,
    scoring,
    releasing,
    explanations,
    reasons,
    monitoring,
    streams,
)
_LIST_OUTPUTS = "outputs"
_WINDOW_OPTIONS = ("train_cutoff", "eval_start", "eval_end")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result under ``results`` in the output directory, and show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelcast").setLevel(logging.INFO)
    if args.job == _LIST_OUTPUTS:
        _list_outputs(build_session(args.master), args.output_dir)
        return 0
    job = all_jobs()[args.job]
    try:
        settings = _settings(args)
        options = {
            option.name: getattr(args, option.name) for option in _get_job_options(job)
        }
        result_df = job(build_session(args.master), args.data_dir, settings, **options)
        write_table(result_df, f"{args.output_dir}/results/{args.job}").show(
            args.show, truncate=40
        )
    except FunnelcastError as error:
        log.error("%s stopped: %s", args.job, error)
        return 1
    return 0


def _list_outputs(spark: SparkSession, output_dir: str) -> None:
    """List each output's current and unreachable directories as tab-separated lines."""
    for name, releases in find_released_outputs(spark, output_dir).items():
        current_paths = [
            path
            for release in releases.kept()[-1:]
            for path in (release.path, *release.carried)
        ]
        for state, paths in (
            ("current", current_paths),
            ("unreachable", releases.unlisted()),
        ):
            for path in paths:
                print(name, state, path, sep="\t")


def _settings(args: argparse.Namespace) -> Settings:
    """Load the settings file or defaults, then apply CLI overrides. ``today`` defaults to the current date."""
    passthrough_options = (
        "output_dir",
        "exports_dir",
        "store_dir",
        "today",
        "run_id",
        "strict",
        "calibration",
    )
    overrides = {
        name: getattr(args, name) for name in passthrough_options if getattr(args, name)
    }
    overrides["windows"] = {
        name: getattr(args, name) for name in _WINDOW_OPTIONS if getattr(args, name)
    }
    if args.model:
        overrides["models"] = MODELS if args.model == "all" else [args.model]
    if args.reuse:
        overrides["reuse"] = REUSABLE_OUTPUTS if "all" in args.reuse else args.reuse
    defaults = Settings(today=date.today())
    return override(
        load_settings(args.settings, defaults) if args.settings else defaults, overrides
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    parent_parser.add_argument(
        "--output-dir", required=True, help="folder to publish to"
    )
    parent_parser.add_argument("--settings", help="TOML file of settings")
    parent_parser.add_argument(
        "--exports-dir", help="folder with closed.csv and open.csv"
    )
    parent_parser.add_argument(
        "--store-dir", help="folder of a CRM store to read the large tables from"
    )
    parent_parser.add_argument(
        "--reuse",
        nargs="+",
        choices=[*REUSABLE_OUTPUTS, "all"],
        help="inputs to take from the output folder",
    )
    parent_parser.add_argument("--model", choices=[*MODELS, "all"])
    parent_parser.add_argument("--calibration", choices=CALIBRATION_METHODS)
    for name in ("today", *_WINDOW_OPTIONS):
        parent_parser.add_argument(
            _to_cli_flag(name), type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    parent_parser.add_argument("--run-id", help="name of the run in the logs")
    parent_parser.add_argument(
        "--strict", action="store_true", help="stop on an invalid export row"
    )
    parent_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names it"
    )
    parent_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="funnelcast", description="Predict and explain which deals will be won."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[parent_parser], help=summary, description=description
        )
        for option in _get_job_options(job):
            converter = (
                date.fromisoformat
                if option.annotation == date | None
                else option.annotation
            )
            job_parser.add_argument(
                _to_cli_flag(option.name), type=converter, default=option.default
            )
    outputs_parser = subparsers.add_parser(
        _LIST_OUTPUTS, help=inspect.getdoc(_list_outputs)
    )
    outputs_parser.add_argument(
        "--output-dir", required=True, help="folder that jobs have published to"
    )
    outputs_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names it"
    )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[len(_JOB_PARAMETERS) :]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
