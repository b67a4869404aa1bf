"""Incremental loads of the listening star from arriving log files.

Each job reads the delivery folder as a file stream (one or more files per
micro-batch, oldest first) and applies every batch with ``foreachBatch``.
Every batch step is idempotent, so a batch replayed after a failure, a file
delivered twice or a late file leaves the stores as one pass over all files
would:

* plays are inserted only when their play key is new (insert-ignore);
* users are merged by the order of events, and only their hash buckets are
  rewritten;
* hourly counts are recomputed for the hours a batch touched, replacing only
  those partitions.

The star's tables change together: one commit per batch makes its plays,
users, instants and rejected rows current at once (:mod:`starloom.sources.commits`).

Progress is kept in the stream's checkpoint folder, so a stopped job resumes
with the first file it has not committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import user_id_of
from starloom.functions.time import MS_PER_DAY, MS_PER_HOUR
from starloom.operators.quality import check_constraints, enforce, union_all
from starloom.operators.upsert import new_rows
from starloom.plans import music as m
from starloom.plans import music_loads as loads
from starloom.sources.commits import (
    Buckets, append_version, commit, current_buckets, new_version, read_appended, read_buckets, read_or_none,
)
from starloom.sources.files import relative_path
from starloom.sources.schemas import LISTEN_LOG
from starloom.sources.sinks import write_partitioned

LOG_SCHEMA = LISTEN_LOG + ", file_path STRING"


def log_stream(spark: SparkSession, source: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """The delivery folder as a stream of log rows, oldest files first.

    ``fmt='parquet'`` reads landed files that carry ``file_path``;
    ``fmt='json'`` reads the raw JSON-lines log files and takes ``file_path``
    from each file's path relative to ``source``.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
    if fmt == "parquet":
        return reader.schema(LOG_SCHEMA).parquet(source)
    if fmt == "json":
        rows = reader.schema(LISTEN_LOG).json(source)
        return rows.select("*", relative_path(source).alias("file_path"))
    raise ValueError(f"unknown log file format {fmt!r}")


def run_available(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- users

def merge_users_batch(batch: DataFrame, store: str, users: Buckets) -> Buckets:
    """Merge the users of a batch of log rows into the users table of ``store``."""
    changes = m.user_versions(batch).persist()
    touched = [r[0] for r in changes.select(users.of("user_id")).distinct().collect()]  # bucket numbers
    users = loads.merge_users(batch.sparkSession, store, changes, users, touched)
    changes.unpersist()
    return users


def stream_users(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1, fmt: str = "parquet",
    buckets: int = loads.USER_BUCKETS,
) -> DataFrame:
    """Keep the users table current from arriving files; returns it after all files.

    A new table gets ``buckets`` hash buckets; a large one needs more.
    """
    users = current_buckets(spark, store, "users", buckets)

    def merge(batch: DataFrame, _: int) -> None:
        nonlocal users
        users = merge_users_batch(batch, store, users)

    run_available(log_stream(spark, source, files_per_batch, fmt), merge, checkpoint)
    return loads.stored_users(spark, store)


# ---------------------------------------------------------------- hourly counts

HOUR_STORE_SCHEMA = "sessionId BIGINT, itemInSession INT, user_id BIGINT, hour_key BIGINT, play_day BIGINT"
HOUR_UPDATES_SCHEMA = "hour_key BIGINT, plays BIGINT, listeners BIGINT, batch_id BIGINT"


def update_hours(batch: DataFrame, batch_id: int, store: str, updates: str) -> None:
    """Insert the batch's new plays and recompute every hour the batch touched.

    Recomputed hours are appended to an update log tagged with the batch id;
    an hour's current value is its latest update, so untouched hours are never
    rewritten and a replayed batch appends the same values again.
    """
    spark = batch.sparkSession
    plays = (
        m.plays(batch)
        .select(*m.PLAY_KEY, user_id_of("userId").alias("user_id"), F.floor(F.col("ts") / MS_PER_HOUR).alias("hour_key"))
        .dropDuplicates(list(m.PLAY_KEY))
        .withColumn("play_day", F.floor(F.col("hour_key") / 24))
        .cache()
    )
    touched = plays.select("hour_key", "play_day").distinct().collect()
    if not touched:
        plays.unpersist()
        return
    hours = [r[0] for r in touched]
    days = sorted({r[1] for r in touched})
    stored = read_or_none(spark, store, HOUR_STORE_SCHEMA)
    new = plays
    if stored is not None:
        known = stored.where(F.col("play_day").isin(days)).select(*m.PLAY_KEY, "play_day")
        new = plays.join(known, [*m.PLAY_KEY, "play_day"], "left_anti")
    write_partitioned(new, store, ["play_day"], mode="append")
    plays.unpersist()
    now = spark.read.schema(HOUR_STORE_SCHEMA).parquet(store).where(
        F.col("play_day").isin(days) & F.col("hour_key").isin(hours)
    )
    counts = now.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    counts.coalesce(1).write.mode("append").parquet(updates)


def hourly_plays(spark: SparkSession, updates: str) -> DataFrame:
    """Current hourly counts: the latest update of each hour."""
    log = spark.read.schema(HOUR_UPDATES_SCHEMA).parquet(updates)
    latest = log.groupBy("hour_key").agg(F.max(F.struct("batch_id", "plays", "listeners")).alias("_u"))
    return latest.select(
        F.timestamp_millis(F.col("hour_key") * MS_PER_HOUR).alias("hour_start"),
        F.col("_u.plays").alias("plays"), F.col("_u.listeners").alias("listeners"),
    )


def stream_hourly_plays(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Running hourly play and listener counts; returns them after all files."""
    store, updates = f"{out}/plays_by_day", f"{out}/hour_updates"
    run_available(
        log_stream(spark, source, files_per_batch, fmt),
        lambda df, bid: update_hours(df, bid, store, updates),
        checkpoint,
    )
    return hourly_plays(spark, updates)


# ---------------------------------------------------------------- the star

PLAY_COLUMNS = (
    "sessionId BIGINT, itemInSession INT, ts BIGINT, userId STRING, level STRING, location STRING, "
    "userAgent STRING, song STRING, artist STRING, length DOUBLE, page STRING"
)
_PLAY = [c.split()[0] for c in PLAY_COLUMNS.split(", ")]
TIME_SCHEMA = "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday INT"


def stored_plays(spark: SparkSession, out: str) -> DataFrame:
    """The plays of all committed batches, one row per play, with the UTC day they fell on."""
    return read_appended(spark, out, "plays", f"{PLAY_COLUMNS}, play_day BIGINT")


def stored_instants(spark: SparkSession, out: str) -> DataFrame:
    """The time rows of all committed batches."""
    return read_appended(spark, out, "time", f"{TIME_SCHEMA}, play_day BIGINT")


def rejected_plays(spark: SparkSession, out: str) -> DataFrame:
    """The plays set aside because their key is not complete, each different row once."""
    return read_appended(spark, out, "rejected", PLAY_COLUMNS)


def write_together(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes that don't depend on each other at the same time, as each alone leaves cores idle.

    Returns when all have ended, and raises the error of one that failed.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    for write in started:
        write.result()


def load_star_batch(batch: DataFrame, out: str, users: Buckets) -> Buckets:
    """Add one batch of log rows to the star kept under ``out``, as one commit.

    Plays and instants are added when they are new, users are merged, and plays
    without a complete key are set aside.  What was written is checked before
    the commit; a failed check raises and leaves every table as it was, and so
    does a stop at any point.  A batch that comes again adds nothing.

    ``users`` says which version of each bucket is current; the state after the
    batch is returned, so it need not be read again for the next one.
    """
    spark, version = batch.sparkSession, new_version()
    day, user = F.floor(F.col("ts") / MS_PER_DAY), user_id_of("userId")
    rows = m.plays(batch).select(*dict.fromkeys([*_PLAY, *m.USER_FIRST]), day.alias("play_day"))
    no_key = F.col("sessionId").isNull() | F.col("itemInSession").isNull() | F.col("ts").isNull()
    seen = rows.agg(
        F.collect_set("play_day").alias("days"), F.collect_set(F.when(user.isNotNull(), users.of(user))).alias("buckets"),
        F.count_if(no_key).alias("rejected"),
    ).first()  # calendar days and bucket numbers
    keyed, in_days = rows.where(~no_key), F.col("play_day").isin(seen.days)

    def write_plays() -> None:
        new = new_rows(stored_plays(spark, out).where(in_days), keyed.select(*_PLAY, "play_day"), m.PLAY_KEY)
        append_version(new, out, "plays", version, ["play_day"])

    def write_instants() -> None:
        instants = m.time_dimension(keyed).withColumn("play_day", F.floor(F.unix_millis("start_time") / MS_PER_DAY))
        new = new_rows(stored_instants(spark, out).where(in_days), instants, ["start_time"])
        append_version(new, out, "time", version, ["play_day"])

    def write_rejected() -> None:
        append_version(rows.where(no_key).select(*_PLAY).subtract(rejected_plays(spark, out)), out, "rejected", version)

    def write_users() -> None:
        loads.write_users(spark, out, m.user_versions(rows).where("user_id is not null"), users, seen.buckets, version)

    appended, writes = ["plays", "time"], [write_plays, write_instants]
    if seen.rejected:
        appended.append("rejected")
        writes.append(write_rejected)
    if seen.buckets:
        writes.append(write_users)
    write_together(spark, *writes)
    merged = users.replaced(seen.buckets, version)
    enforce(written_checks(spark, out, version, merged, seen.buckets))
    commit(spark, out, version, appended, {"users": (users.count, seen.buckets)} if seen.buckets else None)
    return merged


def written_checks(spark: SparkSession, out: str, version: str, users: Buckets, touched: Sequence[int]) -> DataFrame:
    """Keys of what a batch wrote: complete, and each only once."""
    def written(table: str, columns: str) -> DataFrame:
        return spark.read.schema(f"{columns}, version STRING").parquet(f"{out}/{table}").where(F.col("version") == F.lit(version))

    merged = read_buckets(spark, out, "users", users, loads.USER_STATE_SCHEMA, touched)
    return union_all([
        check_constraints(written("plays", PLAY_COLUMNS), "plays", m.PLAY_KEY, m.PLAY_KEY),
        check_constraints(written("time", TIME_SCHEMA), "time", ["start_time"], ["start_time"]),
        check_constraints(merged, "users", ["user_id"], ["user_id"]),
    ])


def load_star(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1, fmt: str = "parquet",
    buckets: int = loads.USER_BUCKETS,
) -> None:
    """Load arriving files into the star stores, until none is left.

    A new users table gets ``buckets`` hash buckets.
    """
    users = current_buckets(spark, out, "users", buckets)

    def load(batch: DataFrame, _: int) -> None:
        nonlocal users
        users = load_star_batch(batch, out, users)

    run_available(log_stream(spark, source, files_per_batch, fmt), load, checkpoint)


def incremental_star(
    spark: SparkSession,
    source: str,
    song_files: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    buckets: int = loads.USER_BUCKETS,
) -> DataFrame:
    """Load arriving files into the star stores (see :func:`load_star`); return the fact after all files.

    Play ids follow event order over every play stored, so they are assigned
    when the fact is read, which makes a late file count as if it had arrived
    on time.
    """
    load_star(spark, source, out, checkpoint, files_per_batch, fmt, buckets)
    return star_fact(spark, song_files, out)


def star_fact(spark: SparkSession, song_files: DataFrame, out: str) -> DataFrame:
    """The fact over the plays stored so far: one row per play, ids in event order."""
    return m.songplays_lookup(stored_plays(spark, out), song_files)
