"""Command-line interface for corpus jobs: ``python -m halfstar.llm JOB CORPUS --result DIR``."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from halfstar.llm import queries
from halfstar.session import create_session
from halfstar.sources.scratch import CHECKPOINT_SETTING


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="halfstar.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if "sf_dir" in inspect.signature(job).parameters:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            subparser.add_argument("corpus", help="the folder that holds the tables")
            subparser.add_argument(
                "--result", required=True, help="a new folder for the result"
            )
            subparser.add_argument(
                "--scratch", help="a shared folder for intermediate results"
            )
            if job is queries.pseudonymised_texts:
                subparser.add_argument(
                    "--key-file", type=Path, required=True, help="holds the key"
                )
    options = parser.parse_args(argv)
    spark = create_session(
        settings=options.scratch and {CHECKPOINT_SETTING: options.scratch}
    )
    if "key_file" in options:
        spark.conf.set(
            queries.KEY_SETTING, options.key_file.read_text(encoding="utf-8").strip()
        )
        queries.require_private_key(spark)
    options.job(spark, options.corpus).write.parquet(options.result)


if __name__ == "__main__":
    main()
