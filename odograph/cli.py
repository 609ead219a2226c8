"""Command-line interface: ``odograph JOB DATA_DIR [options]``, with an option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from enum import Enum

from pyspark.sql import DataFrame

from odograph.functions.boxes import Box
from odograph.plans import (
    areas,
    csv_files,
    end_to_end,
    estimates,
    groups,
    learning,
    live,
    maintenance,
    maps,
    quality,
    queue,
    regions,
    similar,
)
from odograph.session import build_session
from odograph.sources.responses import write_json_lines

Modules = Sequence[types.ModuleType]

_JOB_MODULES = (
    end_to_end,
    queue,
    csv_files,
    live,
    maintenance,
    similar,
    groups,
    areas,
    regions,
    maps,
    quality,
    estimates,
    learning,
)


def discover_jobs(
    modules: Modules = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by job name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, modules: Modules = _JOB_MODULES) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    data_dir = options.pop("data_dir")
    parquet_path = options.pop("to_parquet")
    json_path = options.pop("to_json")
    if "box" in options:
        options["box"] = Box(*options["box"])

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("odograph").setLevel(logging.INFO)
    spark = build_session(options.pop("local"))
    result_df = job(spark, data_dir, **options)
    if parquet_path:
        result_df.write.parquet(parquet_path)
    elif json_path:
        write_json_lines(result_df, json_path)
    else:
        result_df.show(truncate=40)


def _build_parser(modules: Modules) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder that holds the input tables")
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    output_group = common.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet", metavar="PATH", help="write the result, not its first rows"
    )
    output_group.add_argument(
        "--to-json", metavar="PATH", help="the same, as JSON lines"
    )

    parser = argparse.ArgumentParser(
        prog="odograph", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        for parameter, default in (job.__kwdefaults__ or {}).items():
            if kwargs := _get_argparse_kwargs(typing.get_type_hints(job)[parameter]):
                flag = f"--{parameter.replace('_', '-')}"
                help_text = f"default: {default}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, help=help_text, **kwargs
                )
    return parser


def _get_argparse_kwargs(type_hint: typing.Any) -> dict | None:
    """Return the ``add_argument`` kwargs for a type hint, or None if the CLI cannot parse it."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is not None:
        return None
    if type_hint is Box:
        return {
            "type": float,
            "nargs": 4,
            "metavar": tuple(map(str.upper, Box._fields)),
        }
    if type_hint is bool:
        return {"action": "store_true"}
    if issubclass(type_hint, Enum):
        return {"type": type_hint, "choices": list(type_hint)}
    return {"type": type_hint}
