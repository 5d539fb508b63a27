"""Command-line interface: ``python -m hearthstat <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from hearthstat.catalog import AREAS, jobs
from hearthstat.panel.inputs import Inputs, Segment
from hearthstat.session import build_session

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
}
_SEGMENT_FIELDS = [field.name for field in fields(Segment)]


def build_parser(areas: Sequence[str] = AREAS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="hearthstat", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs(areas).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        _, source_param, *parameters = inspect.signature(job).parameters.values()
        if source_param.annotation == "Source":
            _add_input_options(subparser)
        for parameter in parameters:
            if kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            ):
                flag = "--" + parameter.name.replace("_", "-")
                help_text = "default: %(default)s"
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, areas: Sequence[str] = AREAS) -> None:
    """Run the requested job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(areas).parse_args(argv))
    job = jobs(areas)[options.pop("job")]
    output_path = options.pop("save")
    master = options.pop("master")
    if "regions_from" in options:
        segment = Segment(*map(options.pop, _SEGMENT_FIELDS))
        input_paths = options.pop("prices_from"), options.pop("regions_from")
        options["data_dir"] = Inputs(options["data_dir"], *input_paths, segment)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hearthstat").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--prices-from", help="use the prices that a job stored in this folder"
    )
    parser.add_argument(
        "--regions-from", help="use the clean regions stored in this folder"
    )
    for name in _SEGMENT_FIELDS:
        parser.add_argument(f"--{name}", nargs="+", help=f"run on these {name} only")
