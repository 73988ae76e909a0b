"""Command line: `python -m skerry JOB --input FOLDER --output FOLDER [job options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from skerry.catalog import JOB_PACKAGES, discover_jobs
from skerry.session import build_session
from skerry.sources.outputs import Outputs


def _argparse_options(hint) -> dict | None:
    """Return the argparse options for a type hint, or None if the type is not supported on the command line."""
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    member_types = typing.get_args(hint) or (hint,)
    scalar_types = [member for member in member_types if member in (int, float, str)]
    if not scalar_types:
        return None
    return {
        "type": scalar_types[0],
        "nargs": "+" if typing.get_origin(hint) is Sequence else None,
    }


def _add_job_subparser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("%", "%%")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument("--input", required=True, help="folder of the input tables")
    subparser.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    subparser.add_argument("--cores", type=int, help="run locally on this many cores")
    hints = typing.get_type_hints(job)
    for parameter in inspect.signature(job).parameters.values():
        options = _argparse_options(hints[parameter.name])
        if parameter.kind is parameter.KEYWORD_ONLY and options:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run one job. If it has no `output` parameter, write its result to a table named after the job."""
    jobs = discover_jobs(packages)
    parser = argparse.ArgumentParser(prog="skerry", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skerry").setLevel(logging.INFO)
    spark = build_session(options.pop("cores"))
    job = jobs[name]
    if "output" in inspect.signature(job).parameters:
        job(spark, source, output, **options)
    else:
        Outputs(spark, output).publish(name, job(spark, source, **options))


if __name__ == "__main__":
    main()
