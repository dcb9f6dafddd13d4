"""Read and parse headerless, unquoted text files delimited by ``::``.

Lines are read whole and split with column expressions. A CSV reader would treat quotes specially
and could neither keep extra delimiters in the last field nor report why a line is invalid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.sources import files
from halfstar.sources.dataset import MAX_BYTES_PER_BATCH

SEPARATOR = "::"

# Spark's partition directory prefix, and its placeholder for an empty partition value.
_PIECES = "source_file="
_NAMELESS = "__HIVE_DEFAULT_PARTITION__"

# Eighteen digits always fit in a bigint.
_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_RATING_PATTERN = r"\A0*([0-4](\.[0-9]+)?|5(\.0+)?)\z"

# The fields of a rating line, in order, as (name, validation regex, data type).
_RATING_FIELDS = (
    ("user_id", _INTEGER_PATTERN, "long"),
    ("item_id", _INTEGER_PATTERN, "long"),
    ("rating", _RATING_PATTERN, "double"),
    ("ts", _INTEGER_PATTERN, "long"),
)


def read_lines(
    spark: SparkSession, path: str, streaming: bool = False, line_end: str | None = None
) -> DataFrame:
    """Read a text file, or all files under a directory, as ``(source_file, line)`` rows.

    Lines end at LF, CR or CRLF, or only at ``line_end`` if it is given. ``source_file`` is the
    file's path relative to the directory. A large source may be split into part files under a
    partition directory ``source_file=<name>``, in which case the partition value is used instead.
    As usual in Spark, files whose names begin with a dot or an underscore are ignored.
    """
    if streaming:
        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = spark.read
    lines = reader.schema("line string").text(
        path, lineSep=line_end, recursiveFileLookup=True
    )
    return lines.select(
        _source_name(files.depth(spark, path)).alias("source_file"), "line"
    )


def _source_name(folder_depth: int) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    file_path = F.col("_metadata.file_path")
    relative_path = F.regexp_extract(
        file_path, f"^(?:[^/]++/++){{0,{folder_depth}}}(.+)", 1
    )
    parent_dir = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
    partition_value = percent_decode(
        percent_decode(F.substr(parent_dir, F.lit(len(_PIECES) + 1)))
    )
    return (
        F.when(parent_dir == _PIECES + _NAMELESS, "")
        .when(parent_dir.startswith(_PIECES), partition_value)
        .otherwise(percent_decode(relative_path))
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user_id::item_id::rating::ts`` lines, adding typed columns and a ``problem`` column.

    ``problem`` is null for a valid line. Otherwise it is ``field_count`` or the name of the first
    invalid field, and all typed columns are null. Spaces around a field are ignored.
    """
    fields = F.col("_fields")
    reject_reason = F.when(F.size(fields) != len(_RATING_FIELDS), "field_count")
    typed_cols = []
    for position, (name, pattern, data_type) in enumerate(_RATING_FIELDS):
        text = F.trim(F.get(fields, position))
        reject_reason = reject_reason.when(~text.rlike(pattern), name)
        typed_cols.append(
            F.when(F.col("problem").isNull(), text.try_cast(data_type)).alias(name)
        )
    return (
        lines.withColumn("_fields", F.split("line", SEPARATOR))
        .withColumn("problem", reject_reason)
        .select(*lines.columns, *typed_cols, "problem")
    )


def accepted_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows for lines that passed validation."""
    return parsed_df.filter(F.col("problem").isNull()).drop("line", "problem")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its rejection reason."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        "source_file", "line", "problem"
    )


def parse_items(lines: DataFrame) -> DataFrame:
    """Parse ``item_id::title::genres`` lines, adding a column for each field.

    Extra delimiters stay in ``genres``. Missing text fields are empty and invalid ids are null.
    """
    id_text = F.trim(_item_field(0))
    return lines.withColumns(
        {
            "item_id": F.when(
                id_text.rlike(_INTEGER_PATTERN), id_text.try_cast("long")
            ),
            "title": _item_field(1),
            "genres": _item_field(2),
        }
    )


def deduplicate_items(parsed_df: DataFrame) -> DataFrame:
    """Return one ``(item_id, title, genres, n_lines)`` row per id, so joins cannot fan out ratings.

    The lexicographically smallest line is kept, so the result does not depend on input order.
    """
    deduplicated_df = (
        parsed_df.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min("line").alias("line"), row_count().alias("n_lines"))
    )
    return parse_items(deduplicated_df).select("item_id", "title", "genres", "n_lines")


def _item_field(position: int) -> Column:
    return F.coalesce(F.get(F.split("line", SEPARATOR, 3), position), F.lit(""))
