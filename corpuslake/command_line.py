"""Shared ``list`` and ``run JOB DATA_DIR`` commands for any job catalog."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from corpuslake.runtime import build_session
from corpuslake.sources.csv_files import write_csv
from corpuslake.sources.store import Store


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Corpus jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "--out",
        help="the folder for the result and what else the job writes; without it, rows are shown",
    )
    run.add_argument(
        "--csv", action="store_true", help="write the result as CSV instead of Parquet"
    )
    run.add_argument(
        "--set",
        action="append",
        type=_parse_parameter,
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def run_command(
    program: str, jobs: Mapping[str, Callable], argv: Sequence[str] | None = None
) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the requested command."""
    parser = _build_parser(program, jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    job, job_kwargs = jobs[args.job], dict(args.set)
    signature_params = inspect.signature(job).parameters
    allowed = [
        name
        for name, parameter in signature_params.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    if unknown := sorted(set(job_kwargs) - set(allowed)):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown)}; it has: {', '.join(allowed) or 'none'}"
        )
    if args.csv and not args.out:
        parser.error("--csv needs --out")
    if "out_dir" in signature_params:
        job_kwargs["out_dir"] = args.out

    logging.basicConfig(format="%(message)s")
    logging.getLogger("corpuslake").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, args.data_dir, **job_kwargs)
    if not args.out:
        result.show(truncate=40)
    elif args.csv:
        with Store(spark, args.out).new_version("result") as path:
            write_csv(result, path)
    else:
        Store(spark, args.out).write("result", result)
