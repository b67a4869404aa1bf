"""Following listings and hosts over successive scrapes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import parse_money
from starloom.sources.sinks import current_version, publish, write_table

LISTING_STATE = (
    "listing_id BIGINT, host_id BIGINT, price DECIMAL(12,2), first_scrape_id BIGINT, last_scrape_id BIGINT, listed BOOLEAN"
)


def merge_scrape(stored: DataFrame, scrape: DataFrame) -> DataFrame:
    """The stored listings after one scrape.

    Each listing keeps the first and last scrape that held it and the last one's
    values, so a repeated or late scrape changes nothing it should not.  A
    listing is listed while the highest scrape merged so far holds it.
    """
    new = scrape.select(
        F.col("id").alias("listing_id"), "host_id", parse_money("price").alias("price"),
        F.col("scrape_id").alias("first_scrape_id"), F.col("scrape_id").alias("last_scrape_id"), F.lit(True).alias("listed"),
    )
    both = stored.unionByName(new)
    newest = both.agg(F.max("last_scrape_id")).first()[0]
    merged = both.groupBy("listing_id").agg(
        F.min("first_scrape_id").alias("first_scrape_id"), F.max(F.struct("last_scrape_id", "host_id", "price")).alias("_last")
    )
    return merged.select(
        "listing_id", "_last.host_id", "_last.price", "first_scrape_id", "_last.last_scrape_id",
        (F.col("_last.last_scrape_id") == F.lit(newest)).alias("listed"),
    )


def merge_scrapes(spark: SparkSession, history: DataFrame, out: str) -> DataFrame:
    """Merge every scrape of ``history``, one at a time, into the table kept under ``out``.

    A scrape holds nearly every listing, so each merge writes a whole new version
    and then points readers at it; a merge that dies leaves the table before it.
    """
    scrapes = [r[0] for r in history.select("scrape_id").distinct().orderBy("scrape_id").collect()]  # one per month
    version = current_version(spark, out)
    for scrape_id in scrapes:
        stored = spark.read.schema(LISTING_STATE).parquet(version) if version else spark.createDataFrame([], LISTING_STATE)
        version = f"{out.rstrip('/')}/v-{uuid.uuid4().hex}"
        write_table(merge_scrape(stored, history.where(F.col("scrape_id") == F.lit(scrape_id))), version)
        publish(spark, out, version)
    return spark.read.schema(LISTING_STATE).parquet(version) if version else spark.createDataFrame([], LISTING_STATE)


def host_superhost_changes(*scrapes: DataFrame) -> DataFrame:
    """Scrapes in which a host's superhost flag differs from the host's scrape before.

    Listings of one host can disagree within a scrape; the flag on the greatest
    listing id counts.  Scrapes without a flag for the host are skipped.
    """
    columns = ["host_id", "scrape_id", "id", "host_is_superhost"]
    rows = scrapes[0].select(*columns)
    for other in scrapes[1:]:
        rows = rows.unionByName(other.select(*columns))
    flags = rows.where(F.col("host_is_superhost").isin("t", "f")).groupBy("host_id", "scrape_id").agg(
        F.max(F.struct("id", (F.col("host_is_superhost") == "t").alias("flag")))["flag"].alias("is_superhost")
    )
    earlier = Window.partitionBy("host_id").orderBy("scrape_id")
    return flags.select(
        "host_id", "scrape_id", F.lag("scrape_id").over(earlier).alias("previous_scrape_id"), "is_superhost",
        F.lag("is_superhost").over(earlier).alias("_before"),
    ).where("is_superhost != _before").drop("_before")


# ---------------------------------------------------------------- reference SQL

MERGE_LISTING_SCRAPES_SQL = """
SELECT id AS listing_id, m.h AS host_id, TRY_CAST(regexp_replace(m.p, '[$,]', '', 'g') AS DECIMAL(12,2)) AS price,
       f AS first_scrape_id, m.s AS last_scrape_id, m.s = (SELECT max(scrape_id) FROM listing_history) AS listed
FROM (SELECT id, min(scrape_id) AS f, max(struct_pack(s := scrape_id, h := host_id, p := price)) AS m
      FROM listing_history GROUP BY id)
"""

HOST_SUPERHOST_CHANGES_SQL = """
WITH r AS (SELECT host_id, scrape_id, id, host_is_superhost AS f FROM listing_raw
           UNION ALL SELECT host_id, scrape_id, id, host_is_superhost FROM listing_history),
s AS (SELECT host_id, scrape_id, f = 't' AS flag FROM r WHERE f IN ('t', 'f')
      QUALIFY row_number() OVER (PARTITION BY host_id, scrape_id ORDER BY id DESC, f DESC) = 1),
c AS (SELECT *, lag(scrape_id) OVER w AS p, lag(flag) OVER w AS b FROM s WINDOW w AS (PARTITION BY host_id ORDER BY scrape_id))
SELECT host_id, scrape_id, p AS previous_scrape_id, flag AS is_superhost FROM c WHERE b <> flag
"""
