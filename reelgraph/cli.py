"""Run a job from the command line."""

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reelgraph.plans import (
    analysis,
    ingest,
    network,
    profile,
    recommender,
    sampled_network,
    social,
    social_communities,
    social_paths,
)
from reelgraph.session import build_session
from reelgraph.storage import write_table
from reelgraph.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    profile,
    recommender,
    network,
    sampled_network,
    social,
    social_paths,
    social_communities,
    analysis,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function that takes `spark` and `data_dir` and returns a DataFrame."""
    return {
        name: value
        for module in JOB_MODULES
        for name, value in vars(module).items()
        if _is_job(name, value)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show the first rows of its result."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="reelgraph", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "--output", help="folder for the result and for the tables that the job stores"
    )
    run_parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="number of rows to print"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelgraph").setLevel(logging.INFO)
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_args(job, args.set)
    except (SyntaxError, ValueError) as exc:
        parser.error(str(exc))
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    result = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.output:
        result = write_table(result, f"{args.output}/result")
    result.show(args.show, truncate=60)


def parse_job_args(job: Callable[..., DataFrame], assignments: Sequence[str]) -> dict:
    """Parse `NAME=VALUE` strings into job kwargs. Each name is a job parameter or a field of a dataclass parameter."""
    overrides = {
        name: ast.literal_eval(text)
        for name, _, text in (arg.partition("=") for arg in assignments)
    }
    job_kwargs = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field: overrides.pop(field)
                for field in vars(parameter.default)
                if field in overrides
            }
            job_kwargs[name] = dataclasses.replace(parameter.default, **fields)
        elif name in overrides:
            job_kwargs[name] = overrides.pop(name)
    if overrides:
        raise ValueError(f"{job.__name__} has no setting {', '.join(overrides)}")
    return job_kwargs


def _is_job(name: str, value: object) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(value)
        or inspect.getmodule(value) not in JOB_MODULES
    ):
        return False
    signature = inspect.signature(value)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
