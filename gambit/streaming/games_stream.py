"""Raw games arriving as a stream.

Three incremental jobs share one pattern: the raw export (a folder of Parquet
files, or one file) is read with the file stream source, each row is checked
against the games-table constraints, and valid rows are de-duplicated on
``game_id`` by a streaming ``dropDuplicates``, whose state (every game_id
already counted) lives in the query's checkpoint and survives restarts. The
checkpoint also records which files each micro-batch consumed, so a stopped
job resumes from its last committed batch and a replayed batch yields the
same output.

* ``append_valid_games``: valid games go to a Parquet file sink (exactly-once
  through the sink's commit log); invalid rows go, with the failed rule, to a
  quarantine sink.
* ``count_games_by_status``: running counts per victory status; every batch
  rewrites the (small) result table whole, which makes a replay harmless.
* ``upsert_players``: each batch is merged into the players table by
  username, in the buckets its users belong to. These are written to a folder
  that names the batch, so a replayed batch finds its own result and is not
  counted again.

The ``(spark, data_dir)`` functions run these jobs to the end of the
currently available input (``availableNow``) and return the resulting table.

The de-duplication state holds every game_id ever counted, so it grows with
the history; the jobs use the RocksDB state store (state on local disk,
snapshots in the checkpoint) unless the session names another provider.
Spark records the provider in each checkpoint, so a restarted query keeps
the one it started with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.plans.games import FACT_COLUMNS, WINNERS
from gambit.session import output_path
from gambit.sources.files import hadoop_path, is_complete
from gambit.sources.tables import table_path


def _valid() -> Column:
    ok = F.lit(True)
    for c in FACT_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return ok & F.col("winner").isin(*WINNERS) & (F.col("turns") >= 1)


def _reason() -> Column:
    expr = None
    for c in FACT_COLUMNS:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"not_null:{c}")) if expr is None else expr.when(cond, F.lit(f"not_null:{c}"))
    return expr.when(~F.col("winner").isin(*WINNERS), F.lit("check:winner")).when(F.col("turns") < 1, F.lit("check:turns"))


_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Switch the session to the RocksDB state store if it still uses the
    in-memory default; an explicit choice is left alone."""
    if spark.conf.get(_STATE_PROVIDER_KEY, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` (a folder, or a single file,
    which is watched through its folder and a file-name filter)."""
    use_disk_state(spark)
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = hadoop_path(spark, source)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _first_valid_per_game(stream: DataFrame) -> DataFrame:
    return stream.where(_valid()).dropDuplicates(["game_id"])


def _fact(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("int").alias(c) if c == "rated" else F.col(c) for c in FACT_COLUMNS])


def append_valid_games(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new valid game_id of ``source`` to ``base/games`` and
    quarantine invalid rows in ``base/quarantine``; returns the games table."""
    stream = read_stream(spark, source, max_files_per_trigger)
    valid_games = _fact(_first_valid_per_game(stream))
    games = (
        valid_games.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoints/games")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/games")
    )
    quarantine = (
        stream.where(~_valid()).withColumn("reason", _reason())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoints/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/quarantine")
    )
    games.awaitTermination()
    quarantine.awaitTermination()
    # the declared schema also reads a table that no valid row has reached yet
    return spark.read.schema(valid_games.schema).parquet(f"{base}/games")


def count_games_by_status(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct valid games per victory status, kept in
    ``base/counts``; returns that table."""
    target = f"{base}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    counts = (
        _first_valid_per_game(read_stream(spark, source, max_files_per_trigger))
        .groupBy("victory_status")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoints/counts")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not is_complete(spark, target):
        return spark.createDataFrame([], "victory_status string, games bigint")
    return spark.read.parquet(target)


_PLAYERS_STORED = "username string, last_rating int, total_games bigint, last_game_id bigint, last_white int"
# Parts of the players table, by username; a batch rewrites only those it
# touches. A table keeps its number of parts for life.
PLAYER_BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("username"), F.lit(PLAYER_BUCKETS)).cast("int")


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Batch number and folder of every completely written version, oldest first."""
    p, fs = hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted((int(n.split("-")[1]), f"{folder}/{n}") for n in names if n.startswith("batch-") and is_complete(spark, f"{folder}/{n}"))


def _buckets(spark: SparkSession, versions: list[tuple[int, str]]) -> tuple[dict[int, str], list[str]]:
    """The newest folder of each bucket, and the older ones it replaces."""
    newest: dict[int, str] = {}
    replaced = []
    for _, version in versions:
        p, fs = hadoop_path(spark, version)
        for name in (s.getPath().getName() for s in fs.listStatus(p)):
            if name.startswith("bucket="):
                number = int(name.removeprefix("bucket="))
                replaced += [newest[number]] if number in newest else []
                newest[number] = f"{version}/{name}"
    return newest, replaced


def _read_players(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(_PLAYERS_STORED).parquet(*paths) if paths else spark.createDataFrame([], _PLAYERS_STORED)


def _players_of_batch(batch: DataFrame) -> DataFrame:
    """Per user in a batch: games ``n``, latest rating ``r`` and that game's key ``k``."""
    seats = batch.select(
        F.inline(
            F.array(
                F.struct(F.col("white_id").alias("username"), F.col("white_rating").alias("rating"), F.col("game_id"), F.lit(1).alias("w")),
                F.struct(F.col("black_id").alias("username"), F.col("black_rating").alias("rating"), F.col("game_id"), F.lit(0).alias("w")),
            )
        )
    )
    latest = F.struct(F.col("game_id"), F.col("w"))
    return seats.groupBy("username").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("rating", latest).alias("r"),
        F.max(latest).alias("k"),
    )


def _merge_players(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fold the users of one batch into stored players."""
    old_key = F.struct(F.col("last_game_id").alias("game_id"), F.col("last_white").alias("w"))
    j = current.join(fresh, "username", "full")
    take_new = F.col("k").isNotNull() & (F.col("last_game_id").isNull() | (F.col("k") > old_key))
    return j.select(
        "username",
        F.when(take_new, F.col("r")).otherwise(F.col("last_rating")).alias("last_rating"),
        (F.coalesce("total_games", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("total_games"),
        F.when(take_new, F.col("k.game_id")).otherwise(F.col("last_game_id")).alias("last_game_id"),
        F.when(take_new, F.col("k.w")).otherwise(F.col("last_white")).alias("last_white"),
    )


def upsert_players(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``base/players`` current as games arrive: one row per username
    with ``total_games`` and the rating of its latest game (White's rating
    when it played both sides). Returns the table after the last batch.

    A batch writes the buckets of its users anew and leaves the others alone.
    Folders that this call wrote are removed once a later batch replaced
    them; those of earlier calls stay."""
    folder, made = f"{base}/players", []

    def clean(replaced: list[str]) -> None:
        for path in replaced:
            if path.rsplit("/", 1)[0] in made:
                p, fs = hadoop_path(spark, path)
                fs.delete(p, True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = _versions(spark, folder)
        if versions and versions[-1][0] >= batch_id:
            return  # written before a stop, though not yet noted as done
        newest, replaced = _buckets(spark, versions)
        clean(replaced)  # all earlier batches are noted as done, so none is repeated
        fresh = _players_of_batch(batch).persist()
        touched = [r["bucket"] for r in fresh.select(_bucket().alias("bucket")).distinct().collect()]
        if touched:
            current = _read_players(spark, [newest[b] for b in touched if b in newest])
            merged = _merge_players(current, fresh).withColumn("bucket", _bucket())
            made.append(f"{folder}/batch-{batch_id}-{uuid.uuid4().hex}")
            merged.repartition("bucket").write.partitionBy("bucket").parquet(made[-1])
        fresh.unpersist()

    q = (
        _first_valid_per_game(read_stream(spark, source, max_files_per_trigger))
        .writeStream.option("checkpointLocation", f"{base}/checkpoints/players")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    newest, replaced = _buckets(spark, _versions(spark, folder))
    clean(replaced)
    return _read_players(spark, list(newest.values())).select("username", "last_rating", "total_games")


def _base(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    source = table_path(data_dir, "games_raw")
    return source, output_path(spark, "streams", name, source)


def games_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games table after the raw export has streamed in."""
    source, base = _base(spark, data_dir, "games_append")
    return append_valid_games(spark, source, base)


def games_stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per victory status after the raw export has streamed in."""
    source, base = _base(spark, data_dir, "status_counts")
    return count_games_by_status(spark, source, base)


def players_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players table after the raw export has streamed in."""
    source, base = _base(spark, data_dir, "players_upsert")
    return upsert_players(spark, source, base)
