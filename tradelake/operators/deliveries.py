"""Delivery checks on the raw feeds: late, repeated, redelivered and copied notes.

Checks that compare whole texts first group by a SHA-256 digest of the
text, shuffling only digests and paths; the texts themselves are compared
exactly only for the few files whose digests collide, so the result is
byte-exact while the shuffle stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.names import hash_source, mask_source, utc_date


def late_notes(trades: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Notes that arrived more than ``max_lag_days`` days after their trading date (UTC)."""
    notes = trades.select("source_file", "trading_date", "ingested_at").distinct()
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("trading_date")).cast("int")
    return notes.withColumn("lag_days", lag).where(F.col("lag_days") > max_lag_days)


def feed_repeats(trades: DataFrame) -> DataFrame:
    """Notes whose trades the typed feed delivered more than once."""
    per_trade = trades.groupBy("source_file", "trade_seq").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_trade.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"),
        )
        .where(F.col("repeated_rows") > 0)
    )


def redelivered_notes(texts: DataFrame) -> DataFrame:
    """Base names stored by two or more files, and whether all copies are byte-equal."""
    names = (
        texts.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("file_count"))
        .where(F.col("file_count") >= 2)
    )
    copies = texts.join(names.select("source_file"), "source_file", "left_semi")
    summary = copies.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count("text").alias("_texts"),
        F.min("text").alias("_lo"),
        F.max("text").alias("_hi"),
        F.max(F.struct("modified_at", "file_path")).alias("_latest"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )
    identical = (F.col("_texts") == 0) | (
        (F.col("_texts") == F.col("file_count")) & (F.col("_lo") == F.col("_hi"))
    )
    return summary.select(
        "source_file",
        "file_count",
        identical.alias("identical"),
        F.col("_latest.file_path").alias("latest_path"),
        "first_modified",
        "last_modified",
    )


def duplicate_note_texts(texts: DataFrame) -> DataFrame:
    """Files whose whole text is byte-identical to another file's."""
    present = texts.where(F.col("text").isNotNull() & (F.col("text") != "")).select(
        "file_path", "text", F.sha2(F.col("text").cast("binary"), 256).alias("_digest")
    )
    shared = (
        present.groupBy("_digest")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_digest")
    )
    candidates = present.join(shared, "_digest", "left_semi")
    # Exact groups among the candidates; the aggregate is combined inside
    # each task before its shuffle, so a text copied many times stays cheap.
    groups = candidates.groupBy("_digest", "text").agg(
        F.min("file_path").alias("group_first"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return candidates.join(groups, ["_digest", "text"]).select("file_path", "group_first", "group_size")


def source_names(*frames: DataFrame) -> DataFrame:
    """Distinct non-null ``source_file`` values of all the given frames."""
    names = None
    for df in frames:
        part = df.select("source_file")
        names = part if names is None else names.unionByName(part)
    return names.where(F.col("source_file").isNotNull()).distinct()


def masked_sources(names: DataFrame) -> DataFrame:
    return names.select("source_file", mask_source(F.col("source_file")).alias("masked"))


def hashed_sources(names: DataFrame) -> DataFrame:
    return names.select("source_file", hash_source(F.col("source_file")).alias("source_file_hash"))


def sample_notes(notes: DataFrame, seed: int, fraction: float = 0.01, key: str = "file_path") -> DataFrame:
    """Keep each note independently with probability ``fraction``.

    The draw is a hash of the seed and the note's key mapped to [0, 1), so
    the same seed gives the same sample whatever the partitioning or order
    of the input, and a rerun after a lost executor draws the same notes.
    """
    bits53 = (1 << 53) - 1
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(bits53)).cast("double") / float(1 << 53)
    return notes.where(u < fraction)


def replaced_files(files: DataFrame) -> DataFrame:
    """Paths of note files of which a later one has the same base name; among files of one time, the larger path counts as later."""
    newest_first = Window.partitionBy("source_file").orderBy(F.desc("modified_at"), F.desc("file_path"))
    return (
        files.select("source_file", "modified_at", "file_path", F.row_number().over(newest_first).alias("age"))
        .where("age > 1").select("file_path")
    )
