"""Command-line interface: `python -m refundery JOB DATA_DIR [options]`.

Each keyword-only job parameter is exposed as an option of the same name, so schedulers need no glue code.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from refundery.catalog import JOBS, Job
from refundery.session import session_options, start_session
from refundery.sources.service import ServiceConfig
from refundery.storage.jdbc import Database, JdbcTable

# Read credentials from the standard PostgreSQL environment variables to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, then print the first rows or append the full result to `--output`."""
    arguments = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("refundery").setLevel(logging.INFO)
    conf_overrides = dict(setting.split("=", 1) for setting in arguments.conf)
    spark = start_session(
        f"refundery-{arguments.job}",
        {**session_options(delta=arguments.delta), **conf_overrides},
    )
    job = jobs[arguments.job]
    result = job(spark, arguments.data_dir, **_build_job_options(spark, job, arguments))
    if arguments.output:
        result.write.mode("append").parquet(arguments.output)
    elif arguments.show:
        result.show(arguments.show, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="refundery", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input")
        subparser.add_argument("--output", help="Parquet folder to add the result to")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if there is no --output"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        subparser.add_argument(
            "--delta", action="store_true", help="keep silver and gold as Delta tables"
        )
        for parameter in _get_keyword_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "target":
        parser.add_argument(
            "--jdbc-url",
            help="database of the serving table; PGUSER and PGPASSWORD log in",
        )
        parser.add_argument("--schema", default="public")
        parser.add_argument("--table", default="claims")
        parser.add_argument("--connections", type=int, default=Database.connections)
        parser.add_argument(
            "--split-by",
            help="indexed number or date column by whose ranges the table is read",
        )
    elif parameter.name == "service":
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--service-url", help="address that ids are appended to"
        )
        source_group.add_argument(
            "--replay",
            action="store_true",
            help="answer from the table recorded_replies instead",
        )
        parser.add_argument(
            "--app-version", help="version to send along with each call"
        )
        parser.add_argument(
            "--callers",
            type=int,
            default=ServiceConfig.callers,
            help="calls in flight at once",
        )
        parser.add_argument(
            "--calls-per-shift", type=int, default=ServiceConfig.calls_per_shift
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(flag, nargs="+", default=parameter.default)
    else:
        value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        required = parameter.default is parameter.empty
        converter = date.fromisoformat if value_type is date else value_type
        parser.add_argument(
            flag, type=converter, required=required, default=parameter.default
        )


def _build_job_options(
    spark: SparkSession, job: Job, arguments: argparse.Namespace
) -> dict[str, object]:
    options = {
        parameter.name: vars(arguments).get(parameter.name)
        for parameter in _get_keyword_parameters(job)
    }
    if "service" in options and arguments.service_url:
        if not arguments.app_version:
            raise SystemExit("--service-url needs --app-version")
        options["service"] = ServiceConfig(
            arguments.service_url,
            arguments.app_version,
            arguments.callers,
            arguments.calls_per_shift,
        )
    if "target" in options and arguments.jdbc_url:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        database = Database(arguments.jdbc_url, credentials, arguments.connections)
        options["target"] = JdbcTable(
            spark, database, arguments.table, arguments.schema, arguments.split_by
        )
    return options
