"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from deskmart.quality.verdict import CheckFailed
from deskmart.registry import Job, get_all_jobs
from deskmart.session import build_session

logger = logging.getLogger(__name__)

# Maps a job parameter's type annotation to the argparse arguments that parse it.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="deskmart", description="Support-desk analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        _add_options(
            subcommands.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {
                "default": parameter.default,
                "help": f"default: {parameter.default}",
            }
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            **kwargs,
        )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--output",
        help="a new folder for all rows of the result; without it, some are shown",
    )
    result_group.add_argument("--format", default="parquet", choices=_WRITE_OPTIONS)
    result_group.add_argument("--show", type=int, default=20, metavar="ROWS")
    parser.set_defaults(job=job)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. The exit status is 1 for a check that fails under ``--strict``, and 2 for a bad path or query."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output, file_format, rows_to_show = (
        options.pop(name) for name in ("job", "output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskmart").setLevel(logging.INFO)
    try:
        result = job(build_session(f"deskmart {job.__name__}"), **options)
        if output:
            result.write.save(
                output, file_format, mode="errorifexists", **_WRITE_OPTIONS[file_format]
            )
        else:
            result.show(rows_to_show, truncate=60)
    except CheckFailed as exc:
        logger.error("%s", exc)
        return 1
    except AnalysisException as exc:
        logger.error("%s", exc.getMessage())
        return 2
    return 0
