"""Scheduled runs of the whole chain, from note texts to gold, over tables that live from run to run."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelake.functions.keys import trade_hashes
from tradelake.functions.names import trade_month, utc_date
from tradelake.operators import notes
from tradelake.operators.deliveries import replaced_files
from tradelake.operators.loads import GoldStore, StepHook, no_hook, gold_view
from tradelake.plans.common import run_lake
from tradelake.sources import tables
from tradelake.sources.lake import Lake
from tradelake.sources.schemas import FEES, NOTE_SILVER, REJECTS, with_field

SILVER_TABLE = "silver/note_transactions"
REJECTS_TABLE = "silver/rejected_notes"
# What each run found: its note files and their versions, and which files it no longer has as the run before had them.
FILES_TABLE = "silver/_note_files"
_STORED = with_field(with_field(NOTE_SILVER, "parsed_by", StringType()), "trade_month", StringType())
_VERSIONS = "file_path string, time long, version long"
_PARSED = ["file_path", "source_file", "trading_date", "brokerage", *FEES, "trades", "reason"]


class NoteLake:
    """Silver, rejected notes and gold under one root that stays the same for all runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.lake = Lake(spark, root)
        self.gold = GoldStore(spark, root)

    def silver(self) -> DataFrame:
        return self.lake.read_published(SILVER_TABLE, _STORED).drop("parsed_by", "trade_month")

    def rejected_notes(self) -> DataFrame:
        return self.lake.read_published(REJECTS_TABLE, REJECTS)

    def gold_trades(self) -> DataFrame:
        return gold_view(self.gold)

    def run(self, files: DataFrame, run_id: str, on_step: StepHook = no_hook) -> None:
        """Replace silver by the trades of ``files`` and bring gold up to date with it.

        ``files`` are all note files there are now (``file_path, source_file, modified_at, text``); of those with one
        base name, the latest counts. Gold keeps trades of earlier runs that this one no longer has. ``run_id`` names the
        run: starting a stopped run again finishes it, and repeating a finished one changes nothing.
        If the notes hold no trade at all, stored silver stays.
        """
        last = self.lake.published_run(SILVER_TABLE)
        if last != run_id:
            if last:
                self._load_gold(last, no_hook)  # a run that stopped before must reach gold while its silver is there
            new, changed = self._new_files(files, run_id, last)
            parsed = notes.parse_note_rows(new.select("file_path", "source_file", "text")).select(*_PARSED)
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                rejects = notes.rejected_notes(parsed)
                rows = notes.note_silver(parsed).withColumn("parsed_by", F.lit(run_id)).withColumn("trade_month", trade_month(F.col("trading_date")))
                kept = None
                if changed is not None:
                    rejects = rejects.unionByName(_of_other_files(self.rejected_notes(), changed))
                    kept = _of_other_files(self.lake.read_published(SILVER_TABLE, _STORED), changed)
                self.lake.publish(rejects, REJECTS_TABLE, run_id, REJECTS, allow_empty=True)
                if not self.lake.publish(rows, SILVER_TABLE, run_id, _STORED, ["trade_month"], grouped=kept):
                    return
            finally:
                parsed.unpersist()
            on_step(run_id, "silver")
        self._load_gold(run_id, on_step)

    def _new_files(self, files: DataFrame, run_id: str, last: str | None) -> tuple[DataFrame, DataFrame | None]:
        """Files to parse, and the paths of stored files that are gone or differ now; None if nothing stored can be kept.

        Files later than all of the last run are new. The others are compared by a hash of their contents, without moving texts.
        """
        folder = f"{FILES_TABLE}/{run_id}"
        # Few files were replaced, so their paths fit a broadcast and the texts are not shuffled.
        self.lake.replace(replaced_files(files), f"{folder}/replaced")
        latest = files.join(self.lake.read(f"{folder}/replaced"), "file_path", "left_anti")
        time = F.unix_micros("modified_at")
        version = F.xxhash64("source_file", "modified_at", "text")
        self.lake.replace(latest.select("file_path", time.alias("time"), version.alias("version")), f"{folder}/versions")
        # A run that stopped halfway, or had no trades, leaves rejected notes that don't belong to silver.
        before = self.lake.read_or_empty(f"{FILES_TABLE}/{last}/versions", _VERSIONS)
        if not last or self.lake.published_run(REJECTS_TABLE) != last or before.isEmpty():
            return latest, None
        now = self.lake.read(f"{folder}/versions", _VERSIONS)
        newest = before.agg(F.max("time")).first()[0]
        later = lambda at: F.coalesce(at > F.lit(newest).cast("long"), F.lit(False))
        versions = now.withColumn("more", F.lit(1)).unionByName(before.withColumn("more", F.lit(-1))).groupBy("file_path").agg(
            F.sum("more").alias("more"), F.bit_xor("version").alias("differs"), F.bool_and(later(F.col("time"))).alias("later")
        )
        self.lake.replace(versions.where("not later and (more <> 0 or differs <> 0)").select("file_path"), f"{folder}/changed")
        changed = self.lake.read(f"{folder}/changed")
        marked = latest.join(changed.withColumn("_changed", F.lit(True)), "file_path", "left")
        return marked.where(later(time) | F.col("_changed") | F.col("file_path").isNull()), changed

    def _load_gold(self, run_id: str, on_step: StepHook) -> None:
        """Load the trades that a run parsed, and those kept from earlier runs that share an id with a trade that came or went.

        A trade's id stands for all that gold holds of it. Gold therefore has the right rows of every other id,
        and only months with other trades are written.
        """
        if "committed" in self.gold.steps_done(run_id):
            return
        now = self.lake.read_published(SILVER_TABLE, _STORED)
        rows, folder = now.where(F.col("parsed_by") == run_id), f"{FILES_TABLE}/{run_id}"
        kept = now.where(F.col("parsed_by") != run_id)
        if not kept.isEmpty():
            hashes, before = trade_hashes(), self.lake.read_replaced(SILVER_TABLE, _STORED)
            went = before.join(self.lake.read(f"{folder}/changed"), "file_path", "left_semi")
            moved = rows.select(*hashes).unionByName(went.select(*hashes))
            # The few shared ids are found from hashes alone and stored, so that whole rows are not shuffled for them.
            names = moved.columns
            self.lake.replace(kept.select(*hashes).join(moved, names, "left_semi").distinct(), f"{folder}/shared")
            rows = rows.unionByName(kept.select("*", *hashes).join(self.lake.read(f"{folder}/shared"), names, "left_semi").drop(*names))
        self.gold.load(rows.drop("parsed_by", "trade_month"), run_id, on_step=on_step)


def _of_other_files(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored rows of files that stayed as they were; a file without a path is always parsed again."""
    return stored.where(F.col("file_path").isNotNull()).join(changed, "file_path", "left_anti").select(*stored.columns)


def scheduled_lake_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run for each year in which note files arrived, over all files up to its end; returns the flat gold view."""
    texts = tables.note_texts(spark, tables_dir)
    stored = NoteLake(spark, run_lake(spark, "scheduled").root)
    arrived = F.year(utc_date(F.col("modified_at")))
    for year in sorted(r[0] for r in texts.select(arrived).distinct().collect()):
        stored.run(texts.where(arrived <= year), f"year-{year}")
    return stored.gold_trades()
