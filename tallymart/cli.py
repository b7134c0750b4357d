"""Command-line interface: `python -m tallymart <domain> <job> [options]`.

A job is any public function in a domain's modules that takes a SparkSession and returns a DataFrame. Its options
come from the function's string, numeric and boolean parameters, and its help text from the docstring.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.dates import MonthSpan
from tallymart.plans import catalog
from tallymart.plans.bank import dashboard as bank_dashboard
from tallymart.plans.bank import forecast, planning, statements
from tallymart.plans.bank import ingest as bank_ingest
from tallymart.plans.bank import reports as bank_reports
from tallymart.plans.bank import star as bank_star
from tallymart.plans.company import dashboard as company_dashboard
from tallymart.plans.company import (
    bridge,
    ledger,
    mart,
    refresh,
    subscriptions,
    supply,
    warehouse,
)
from tallymart.plans.company.rules import SnapshotPolicy
from tallymart.plans.gym import churn_model, members, publishing, scorecards, win_back
from tallymart.plans.gym import ingest as gym_ingest
from tallymart.plans.gym import reports as gym_reports
from tallymart.plans.gym import star as gym_star
from tallymart.plans.quality import checks
from tallymart.session import build_session
from tallymart.streaming import bank as bank_streams
from tallymart.streaming import company as company_streams
from tallymart.streaming.batches import Pace

DOMAIN_MODULES = {
    "bank": (
        bank_ingest,
        bank_star,
        bank_reports,
        statements,
        planning,
        forecast,
        bank_dashboard,
    ),
    "gym": (
        gym_ingest,
        gym_star,
        members,
        gym_reports,
        publishing,
        scorecards,
        churn_model,
        win_back,
    ),
    "company": (
        warehouse,
        subscriptions,
        bridge,
        ledger,
        supply,
        company_dashboard,
        refresh,
    ),
    "measures": (catalog,),
    "quality": (checks,),
    "stream": (bank_streams, company_streams),
}


def _span(text: str) -> MonthSpan:
    return MonthSpan(*text.split(":"))


class _Filters(argparse.Action):
    """Parses `column=value` pairs into a dict of lists; repeating a column appends a value."""

    def __call__(self, parser, namespace, pairs, option_string=None):
        filters = {}
        for pair in pairs:
            column, has_value, value = pair.partition("=")
            if not has_value:
                parser.error(f"expected COLUMN=VALUE, not '{pair}'")
            filters.setdefault(column, []).append(value)
        setattr(namespace, self.dest, filters)


# Keyword arguments to `add_argument` for each supported parameter type.
ARGUMENT_KWARGS_BY_TYPE = {
    str: {},
    mart.Source: {},
    members.Source: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str] | None: {"nargs": "+"},
    MonthSpan: {"type": _span, "metavar": "YYYY-MM:YYYY-MM"},
    SnapshotPolicy: {
        "type": lambda text: SnapshotPolicy(_span(text)),
        "metavar": "YYYY-MM:YYYY-MM",
    },
    Pace: {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes' or the like",
    },
    catalog.Filters
    | None: {"nargs": "+", "action": _Filters, "metavar": "COLUMN=VALUE"},
}
ARGUMENT_KWARGS_BY_TYPE |= {
    arg_type | None: ARGUMENT_KWARGS_BY_TYPE[arg_type]
    for arg_type in (str, date, MonthSpan)
}


def discover_jobs(modules: Sequence[ModuleType]) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in `modules` that take a SparkSession and return a DataFrame."""
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                hints = function.__annotations__
                if (
                    hints.get("spark") is SparkSession
                    and hints.get("return") is DataFrame
                ):
                    yield function


def _add_job_parser(job_parsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    summary = description.split("\n\n")[0].replace("%", "%%")
    parser = job_parsers.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in ARGUMENT_KWARGS_BY_TYPE:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **ARGUMENT_KWARGS_BY_TYPE[parameter.annotation],
            )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    parser.add_argument(
        "--save-as", choices=("parquet", "csv", "json"), default="parquet"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallymart", description="Business analytics jobs on Spark."
    )
    domain_parsers = parser.add_subparsers(required=True)
    for domain, modules in DOMAIN_MODULES.items():
        job_parsers = domain_parsers.add_parser(domain).add_subparsers(
            required=True, metavar="JOB"
        )
        for job in discover_jobs(modules):
            _add_job_parser(job_parsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job, num_rows, output_dir, file_format = (
        options.pop(name) for name in ("job", "show", "save", "save_as")
    )
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **options)
        if output_dir:
            result.write.save(output_dir, file_format, header=True)
        else:
            result.show(num_rows, truncate=False)
    except (OSError, ValueError, AnalysisException) as error:
        print(f"tallymart: {error}", file=sys.stderr)
        return 1
    return 0
