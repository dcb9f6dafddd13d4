"""Runnable jobs.

Each job takes a SparkSession and an input directory and returns its result as a DataFrame. Jobs
that write tables or models also take ``output_dir``, which defaults to the application's scratch
directory. Unless documented otherwise, jobs use only valid ratings: those with no nulls and a
rating between 0 and 5. Duplicate rows are not removed.

Each module's ``<module>_sql.py`` companion is a reference implementation in plain DuckDB SQL, not
designed to scale. The tests compare the results of the two.
"""
