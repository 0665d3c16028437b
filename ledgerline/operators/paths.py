"""Match file paths to location prefixes without comparing every pair.

A spec's source is "every file whose path starts with the location".  Instead
of a nested-loop join of files and locations, each file path is expanded to its
folder prefixes (one per "/", so a handful per path) and joined on equality with
the folder part of each location; the exact ``startswith`` test then runs only
on those candidates.  Exact for any location, including ones that end inside a
file or folder name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import col_ref


def folder_prefixes(path: Column) -> Column:
    """Every prefix of ``path`` that ends with "/", plus the empty prefix."""
    parts = F.split(path, "/")
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), n - 1),
                           lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")),
                    F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>")))


def folder_part(location: Column) -> Column:
    """The location up to and including its last "/" (empty when it has none)."""
    return F.regexp_extract(location, r"^(.*/)", 1)


def match_prefixes(files: DataFrame, path_col: str, locations: DataFrame,
                   location_col: str) -> DataFrame:
    """Rows of ``files`` joined with every row of ``locations`` whose location
    the file path starts with."""
    f = files.withColumn("_folder", F.explode(folder_prefixes(col_ref(path_col))))
    loc = locations.withColumn("_folder", folder_part(col_ref(location_col)))
    return (f.join(loc, "_folder")
             .where(col_ref(path_col).startswith(col_ref(location_col)))
             .drop("_folder"))
