"""Command-line entry point: ``python -m basketspace JOB --data-dir FOLDER``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from basketspace import plans, streaming
from basketspace.plans.samples import prepare_baskets
from basketspace.session import build_session
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.csv_folders import CsvInputs
from basketspace.sources.tables import SHOP_TABLES
from basketspace.sources.workspace import Output, scratch_scope


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover functions in the job packages with the signature ``(spark, <input>, settings)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[::2] == [
                    "spark",
                    "settings",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketspace")
    commands = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        if job is prepare_baskets:
            for table in SHOP_TABLES:
                option = "--" + table.replace("_", "-")
                command.add_argument(option, required=True, help="CSV file or folder")
        else:
            command.add_argument("--data-dir", help="folder of the input tables")
        command.add_argument(
            "--output-dir", help="folder for the result and published tables"
        )
        command.add_argument("--settings", help="TOML file with settings")
        command.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        command.add_argument("--quiet", action="store_true", help="log warnings only")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, publish its result as the table ``results/JOB`` and show the first rows."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketspace").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )

    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    if args.job is prepare_baskets:
        source = CsvInputs(**{table: getattr(args, table) for table in SHOP_TABLES})
    elif args.data_dir or settings.basket_lines:
        source = args.data_dir
    else:
        parser.error("give --data-dir, or settings that name published basket_lines")
    spark = build_session(args.master)
    output = Output(spark, args.output_dir or settings.output_dir)
    with scratch_scope(spark):
        result_df = args.job(spark, source, replace(settings, output_dir=output.folder))
        output.publish(f"results/{args.name}", result_df).show(truncate=60)


if __name__ == "__main__":
    main()
