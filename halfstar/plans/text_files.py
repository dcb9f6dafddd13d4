"""Jobs that ingest raw ``::``-delimited rating and film files from an input directory.

LF, CR and CRLF are all treated as line separators, unless ``line_end`` specifies a single one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import RATING_COLUMNS
from halfstar.operators.joins import join_film_metadata, union_with_label, union_all
from halfstar.operators.ranking import with_rank
from halfstar.operators.sampling import SEED
from halfstar.operators.splits import HOLDOUT, Split
from halfstar.sources import files, text
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize
from halfstar.streaming import feed

# Default paths relative to the input directory. Each can be a text file or a directory of them.
RATING_FILES = "ratings"
FILM_FILES = "films"

# Text lines have no id, so sampling uses these columns as a natural key.
LINE_KEY = ("user_id", "item_id", "ts")

PREPARED_TABLES = ("dev", "holdout", "catalogue", "rejected_lines", "film_id_problems")


def scan_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rating_files: str = RATING_FILES,
    line_end: str | None = None,
) -> DataFrame:
    """Parse the rating files and return every line with its typed fields or rejection reason.

    Writes valid rows to ``ratings`` and invalid lines to ``rejected_lines``.
    """
    parsed = _parse_rating_files(spark, files.join(input_dir, rating_files), line_end)
    Outputs(spark, output_dir).write_all(
        {
            "ratings": text.accepted_ratings(parsed),
            "rejected_lines": text.rejected_lines(parsed),
        }
    )
    return parsed


def scan_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    film_files: str = FILM_FILES,
    line_end: str | None = None,
) -> DataFrame:
    """Parse each catalogue line into ``(item_id, title, genres)`` and write the rows to ``films``.

    No lines are dropped: invalid ids become null, and duplicate ids are kept.
    """
    lines = text.read_lines(spark, files.join(input_dir, film_files), line_end=line_end)
    parsed = text.parse_items(lines)
    return Outputs(spark, output_dir).write(
        "films", parsed.select("item_id", "title", "genres")
    )


def import_text_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rating_files: str = RATING_FILES,
    film_files: str = FILM_FILES,
    line_end: str | None = None,
) -> DataFrame:
    """Import raw text as ``ratings`` and ``films``, so table-based jobs can read ``output_dir``.

    ``row_key`` is assigned by sorting on the rating columns, so it is independent of the input
    file layout. Invalid records are quarantined in ``rejected_lines`` and ``film_id_problems``.
    A rerun overwrites the tables. Returns the ratings joined with film metadata.
    """
    parsed = _parse_rating_files(spark, files.join(input_dir, rating_files), line_end)
    catalogue, id_problems = _load_catalogue(
        spark, files.join(input_dir, film_files), line_end
    )
    # Duplicate lines are interchangeable. The serial column only distributes them across tasks.
    accepted = text.accepted_ratings(parsed).select(
        *RATING_COLUMNS, F.monotonically_increasing_id().alias("serial")
    )
    ranked = with_rank(accepted, accepted.columns)
    outputs = Outputs(spark, output_dir)
    outputs.write_all(
        {
            "ratings.parquet": ranked.selectExpr("rank AS row_key", *RATING_COLUMNS),
            "films.parquet": catalogue,
            "rejected_lines": text.rejected_lines(parsed),
            "film_id_problems": id_problems,
        }
    )
    dataset = Dataset(spark, outputs.folder)
    return join_film_metadata(dataset.table("ratings"), dataset.films)


def prepare_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rating_files: str = RATING_FILES,
    film_files: str = FILM_FILES,
    line_end: str | None = None,
    share: float = HOLDOUT.share,
    seed: int = SEED,
) -> DataFrame:
    """Write ``dev`` and ``holdout`` from raw text and return their union, labelled by ``split``.

    Every holdout user and item also appears in ``dev``. A rerun overwrites the tables.
    """
    paths = files.join(input_dir, rating_files), files.join(input_dir, film_files)
    tables = prepared_tables(
        spark, *paths, line_end, replace(HOLDOUT, share=share), seed
    )
    written = Outputs(spark, output_dir).write_all(tables)
    return union_with_label("split", dev=written["dev"], holdout=written["holdout"])


def stream_ingest_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rating_files: str = RATING_FILES,
    line_end: str | None = None,
) -> DataFrame:
    """Incrementally ingest new rating files and summarise all data ingested so far.

    Returns the accepted and rejected line counts, mean rating and time range per source file.
    """
    outputs = Outputs(spark, output_dir)
    path = files.join(input_dir, rating_files)
    lines = text.read_lines(spark, path, streaming=True, line_end=line_end)
    accepted = feed.ingest_lines(lines, outputs).catch_up()
    return (
        union_all([accepted, outputs.read("rejected_lines")])
        .groupBy("source_file")
        .agg(
            F.count("rating").alias("n_accepted"),
            F.count("problem").alias("n_rejected"),
            F.avg("rating").alias("mean_rating"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def prepared_tables(
    spark: SparkSession,
    rating_path: str,
    film_path: str,
    line_end: str | None,
    split: Split,
    seed: int,
) -> dict[str, DataFrame]:
    """Build the :data:`PREPARED_TABLES` by name: both splits, the catalogue and invalid records."""
    parsed = _parse_rating_files(spark, rating_path, line_end)
    catalogue, id_problems = _load_catalogue(spark, film_path, line_end)
    # Join film metadata after the split, so that sampling operates on narrow rows.
    splits = split.apply(
        text.accepted_ratings(parsed).select(*RATING_COLUMNS), LINE_KEY, seed
    )
    return {
        **{name: join_film_metadata(df, catalogue) for name, df in splits.items()},
        "catalogue": catalogue,
        "rejected_lines": text.rejected_lines(parsed),
        "film_id_problems": id_problems,
    }


def _load_catalogue(
    spark: SparkSession, path: str, line_end: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the catalogue deduplicated by id, and a report of invalid and duplicate ids."""
    film_lines = text.parse_items(text.read_lines(spark, path, line_end=line_end))
    catalogue = materialize(text.deduplicate_items(film_lines))
    id_problems = union_with_label(
        "problem",
        unusable_id=film_lines.filter(F.isnull("item_id")).select(
            "source_file", "line"
        ),
        repeated_id=catalogue.filter(F.col("n_lines") > 1).select("item_id", "n_lines"),
    )
    return catalogue.drop("n_lines"), id_problems


def _parse_rating_files(
    spark: SparkSession, path: str, line_end: str | None
) -> DataFrame:
    return materialize(
        text.parse_ratings(text.read_lines(spark, path, line_end=line_end))
    )
