"""Command-line interface: ``python -m viewledger <job> --source <folder> [options]``.

Options are generated from each job's function signature, so the two stay in sync. Only ``--now`` and ``--as-of``
override the function's defaults, using the current UTC time and date.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from viewledger.jobs import JOBS, Job
from viewledger.session import build_session
from viewledger.streaming.runner import TriggerConfig

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "viewledger", description="Viewing, billing and account jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are printed",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "csv", "json"],
            help="of the output",
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        param_type, *optional = get_args(hints[name]) or [hints[name]]
        if param_type is TriggerConfig:
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
        elif param_type is bool:
            subparser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty or name == "target":
            subparser.add_argument(option, type=param_type, required=True)
        else:
            now = datetime.now(timezone.utc).replace(microsecond=0)
            # Streaming jobs treat None as the processing time of each micro-batch.
            default = {"now": None if optional else now, "as_of": now.date()}.get(
                name, parameter.default
            )
            subparser.add_argument(
                option,
                type=_PARSERS.get(param_type, param_type),
                default=default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    output_format = options.pop("format")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )
    result = job(spark or build_session(), **options)
    if output:
        result.write.save(output, output_format, header=True)
    else:
        result.show(truncate=False)
