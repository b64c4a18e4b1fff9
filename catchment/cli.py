"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from catchment import plans, streaming
from catchment.session import build_session
from catchment.sources.sinks import write_table

Job = Callable[..., DataFrame]

_COMMON_JOB_PARAMS = ("spark", "data_dir", "out_dir")


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if tuple(inspect.signature(function).parameters)[:2] == _COMMON_JOB_PARAMS[:2]
    }


def jobs() -> dict[str, Job]:
    """Return all jobs in ``plans`` and ``streaming``, sorted by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs_by_name |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs_by_name.items()))


def build_parser(
    prog: str, description: str, jobs_by_name: Mapping[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs_by_name.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out-dir", required=True, help="the folder for all that is saved"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for param in inspect.signature(job).parameters.values():
            if param.name not in _COMMON_JOB_PARAMS:
                _add_job_option(subparser, param.name, param.default)
    return parser


def _add_job_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": type(default)}
    option = f"--{name.replace('_', '-')}"
    parser.add_argument(option, default=default, help="default: %(default)s", **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("catchment", "Geographic features for retail.", jobs(), argv)


def run_command(
    prog: str,
    description: str,
    jobs_by_name: Mapping[str, Job],
    argv: Sequence[str] | None,
) -> None:
    """Run the selected job and write its result to ``<out-dir>/results/<job>``."""
    options = vars(build_parser(prog, description, jobs_by_name).parse_args(argv))
    name, master, out_dir = (options.pop(key) for key in ("job", "master", "out_dir"))
    job = jobs_by_name[name]
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("catchment").setLevel(logging.INFO)
    result_df = write_table(
        job(build_session(master), **options), f"{out_dir}/results", name
    )
    print(f"{name}: {result_df.count()} rows in {out_dir}/results/{name}")
