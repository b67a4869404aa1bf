"""Readers of raw delivery files: JSON song files, JSON-lines activity logs, the
daily event CSV export, the listings and reviews CSV exports, place files and
saved recipe responses.

Every reader applies a declared schema and records which file delivered each
row (relative to the root it was given), so the result has the shape of the
landed raw tables the jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schemas import (
    EVENT_CSV,
    LISTEN_LOG,
    LISTING,
    PLACE,
    RECIPE_RESPONSE,
    REVIEW,
    SONG_FILE,
)

# The CSV dialect of the exports: header, double-quote quoting with doubled
# quotes inside values, and values that may span lines.
EXPORT_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}


def relative_path(root: str, column: str = "_metadata.file_path"):
    """The delivering file's path relative to ``root`` (scheme and prefix removed)."""
    base = root.rstrip("/").split("://")[-1].lstrip("/")
    path = F.regexp_replace(F.col(column), r"^[a-zA-Z]+:", "")
    return F.regexp_replace(F.regexp_replace(path, r"^/+", ""), "^" + _escape(base) + "/?", "")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def scan_files(
    spark: SparkSession,
    root: str,
    fmt: str,
    schema: str,
    pattern: str | None = None,
    lineage: str = "file_path",
    **options: str,
) -> DataFrame:
    """Every file under ``root`` (recursively) matching ``pattern`` as one table.

    Adds ``lineage``: the file's path relative to ``root``.
    """
    reader = spark.read.schema(schema).format(fmt).option("recursiveFileLookup", "true").options(**options)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(root)
    return df.select("*", relative_path(root).alias(lineage))


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """The song catalogue: one JSON object per ``*.json`` file under ``root``."""
    return scan_files(spark, root, "json", SONG_FILE, "*.json")


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """The activity log: JSON lines in the daily ``*-events.json`` files under ``root``.

    ``userId`` is read as text: logged-out rows carry an empty string.
    """
    return scan_files(spark, root, "json", LISTEN_LOG, "*.json")


def read_event_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """The daily event CSV export, every field as written, with ``file_name``."""
    return scan_files(
        spark, root, "csv", EVENT_CSV, "*.csv", lineage="file_name",
        header="true", quote='"', escape='"', multiLine="true", encoding="UTF-8",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )


def read_export_csv(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """A CSV export read by position with a declared schema.

    Returns the rows that parse and, separately, the raw text of rows whose
    numeric fields do not (kept in ``_corrupt_record``).  The missing-value
    marker is left as text; staging turns it into null.
    """
    df = (
        spark.read.schema(schema + ", _corrupt_record STRING")
        .options(**EXPORT_CSV, mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")
        .csv(path)
    )
    df = df.cache()
    return df.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record"), df.where(
        F.col("_corrupt_record").isNotNull()
    ).select("_corrupt_record")


def read_listings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return read_export_csv(spark, path, LISTING)


def read_reviews_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return read_export_csv(spark, path, REVIEW)


def read_places(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Restaurants or attractions, as JSON records or headerless ``;``-separated
    text (optionally gzip, chosen by the file suffix)."""
    if fmt == "json":
        return spark.read.schema(PLACE).json(path)
    if fmt == "delimited":
        return spark.read.schema(PLACE).options(
            sep=";", header="false", quote="\u0000", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        ).csv(path)
    raise ValueError(f"unknown place file format {fmt!r}")


def read_recipe_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved recipe-service responses: one JSON object per response with its
    ``meals`` list, which may be null or empty."""
    return spark.read.schema(RECIPE_RESPONSE).json(path)


# Where the delivery tree keeps each day's activity log file.
LOG_FILE_TEMPLATE = "log_data/{d:%Y}/{d:%m}/{d:%Y-%m-%d}-events.json"


def read_log_period(spark: SparkSession, root: str, run_date, template: str = LOG_FILE_TEMPLATE) -> DataFrame:
    """The activity log of one run date only: the path is rendered from
    ``template``, so no other file is listed or read (scheduled and backfill
    runs stage one period this way)."""
    path = f"{root.rstrip('/')}/{template.format(d=run_date)}"
    return spark.read.schema(LISTEN_LOG).json(path).select("*", relative_path(root).alias("file_path"))
