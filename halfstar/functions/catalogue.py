"""Column expressions for parsing movie titles and genre strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_labels(genres: Column) -> Column:
    """Return the distinct non-empty pipe-delimited labels verbatim, or an empty array for null."""
    labels = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.array_distinct(F.array_remove(labels, ""))


def release_year(title: Column) -> Column:
    """Extract the year in parentheses at the end of a title, or null if there is none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)\s*\z", 1).try_cast("long")
