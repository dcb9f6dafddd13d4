"""Command-line interface: ``python -m halfstar JOB INPUT [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from halfstar import plans
from halfstar.session import create_session
from halfstar.sources.scratch import CHECKPOINT_SETTING

_INPUT_PARAMETERS = ("data_dir", "input_dir")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public :mod:`halfstar.plans` functions that take an input directory, by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters
            if not name.startswith("_") and any(
                key in parameters for key in _INPUT_PARAMETERS
            ):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, input_dir, result_dir, n_preview_rows = map(
        options.pop, ("job", "input", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)

    scratch_dir = options.pop("scratch")
    spark = create_session(
        settings={CHECKPOINT_SETTING: scratch_dir} if scratch_dir else None
    )
    result_df = job(spark, input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(n_preview_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the folder that holds the job's input")
        subparser.add_argument(
            "--result", help="a new folder for the result, as plain Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--scratch", help=f"a shared folder; default: {CHECKPOINT_SETTING}"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            default = parameter.default
            flag = "--" + option.replace("_", "-")
            help_text = f"default: {default}"
            if option == "output_dir":
                subparser.add_argument(
                    "--output", dest=option, required=True, help="where it writes"
                )
            elif isinstance(default, tuple):
                element_type = type(default[0])
                nargs = len(default)
                subparser.add_argument(
                    flag,
                    type=element_type,
                    nargs=nargs,
                    default=default,
                    help=help_text,
                )
            elif isinstance(default, int | float | str):
                subparser.add_argument(
                    flag, type=type(default), default=default, help=help_text
                )
            elif default is None:
                subparser.add_argument(flag)
    return parser
