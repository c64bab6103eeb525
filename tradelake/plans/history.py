"""Gold as it was known at any past time.

Late and corrected notes change what past months look like. The history is a log of changes: when a trade appeared, changed or
went away. Runs only ever add to it, and what was known at a time follows from the changes up to then.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType, TimestampType

from tradelake.operators.notes import note_silver, parse_note_rows
from tradelake.plans.common import run_lake
from tradelake.sources import tables
from tradelake.sources.lake import Lake
from tradelake.sources.schemas import ALLOCATED, SILVER, with_field

CHANGES, RUNS = "history/changes", "history/runs"
KEY = ["source_file", "trade_seq"]
STATE = ["trading_date", "brokerage", "asset", "operation", "quantity", "unit_price", "gross_value", *ALLOCATED, "allocated_total_cost"]

_LOG = StructType([SILVER["source_file"]])
for _name, _type in (("trade_seq", IntegerType()), ("known_from", TimestampType()), ("present", BooleanType())):
    _LOG = with_field(_LOG, _name, _type)
for _name in STATE:
    _LOG = with_field(_LOG, _name, SILVER[_name].dataType)
_LOG = with_field(_LOG, "run_id", StringType())


def changes_of(periods: DataFrame) -> DataFrame:
    """Changes that follow from periods in which trades had a state: ``source_file, trade_seq, known_from, until, stored, state``.

    Periods that follow each other with an equal state are one. The start of ``stored`` ones is known already.
    """
    order = Window.partitionBy(*KEY).orderBy("known_from")
    goes_on = F.lag("until").over(order).eqNullSafe(F.col("known_from")) & F.lag("state").over(order).eqNullSafe(F.col("state"))
    ends = F.col("until").isNotNull() & ~F.lead("known_from").over(order).eqNullSafe(F.col("until"))

    def change(when: Column, at: str, present: bool) -> Column:
        state = F.col("state") if present else F.lit(None).cast(periods.schema["state"].dataType)
        return F.when(when, F.struct(F.col(at).alias("known_from"), F.lit(present).alias("present"), state.alias("state")))

    marked = periods.select("*", (~goes_on & ~F.col("stored")).alias("starts"), ends.alias("ends"))
    both = F.array_compact(F.array(change(F.col("starts"), "known_from", True), change(F.col("ends"), "until", False)))
    return marked.select(*KEY, F.explode(both).alias("change")).select(*KEY, "change.known_from", "change.present", "change.state.*")


class TradeHistory:
    """The stored history of all trades under one root, which later runs extend."""

    def __init__(self, spark: SparkSession, root: str):
        self.lake = Lake(spark, root)

    def _runs(self) -> list[str]:
        return [r["run_id"] for r in self.lake.read_or_empty(RUNS, StructType([_LOG["run_id"]])).distinct().collect()]

    def changes(self) -> DataFrame:
        """All changes by finished runs; a state is null throughout where a trade went away."""
        return self.lake.read_or_empty(CHANGES, _LOG).where(F.col("run_id").isin(self._runs())).drop("run_id")

    def extend(self, files: DataFrame, run_id: str) -> None:
        """Add what newly arrived note files change: ``file_path, source_file, modified_at, text``.

        A file replaces all trades of earlier files with its base name, even if it has none; of those with one time, the larger
        path counts. Files come in the order of their times: one from before a note's last change is left out, so
        giving files again changes nothing. A stopped run can be started again under its id, and a finished one is not repeated.
        """
        if run_id in self._runs():
            return
        log = self.changes()
        last = log.groupBy("source_file").agg(F.max("known_from").alias("last"))
        versions = (
            files.groupBy("source_file", "modified_at").agg(F.max("file_path").alias("file_path")).join(last, "source_file", "left")
            .where("last is null or modified_at > last")
            .select("file_path", "source_file", F.col("modified_at").alias("known_from"), F.lead("modified_at").over(
                Window.partitionBy("source_file").orderBy("modified_at")).alias("until"))
        )
        state = F.struct(*STATE).alias("state")
        parsed = note_silver(parse_note_rows(files.select("file_path", "source_file", "text")))
        arrived = parsed.select("file_path", F.col("trade_seq").cast("int").alias("trade_seq"), state).join(versions, "file_path")
        first = versions.groupBy("source_file").agg(F.min("known_from").alias("until"))
        stored = _latest(log).select(*KEY, "known_from", state).join(first, "source_file")
        columns = [*KEY, "known_from", "until", "state"]
        periods = arrived.select(*columns, F.lit(False).alias("stored")).unionByName(stored.select(*columns, F.lit(True).alias("stored")))
        self.lake.replace_partitions(changes_of(periods).withColumn("run_id", F.lit(run_id)), CHANGES, ["run_id"])
        self.lake.append(self.lake.spark.createDataFrame([(run_id,)], "run_id string").coalesce(1), RUNS)

    def periods(self) -> DataFrame:
        """One row for each trade and unbroken time in which it stayed the same; ``known_to`` is null if it still does."""
        until = F.lead("known_from").over(Window.partitionBy(*KEY).orderBy("known_from"))
        return self.changes().withColumn("known_to", until).where("present").select(*KEY, "known_from", "known_to", *STATE)

    def trades_at(self, time: datetime) -> DataFrame:
        """The trades as they were known at a time, each since when it was so."""
        return _latest(self.changes().where(F.col("known_from") <= F.lit(time)))

    def members(self, name: str) -> DataFrame:
        """Members of a dimension (``brokerage``, ``asset``, ``operation`` or ``trading_date``) and when each became known."""
        return self.changes().where(F.col("present") & F.col(name).isNotNull()).groupBy(name).agg(F.min("known_from").alias("known_from"))


def _latest(changes: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("known_from", "present", *STATE), "known_from").alias("newest")
    return changes.groupBy(*KEY).agg(newest).where("newest.present").select(*KEY, "newest.*").drop("present")


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of all note files and return its periods."""
    history = TradeHistory(spark, run_lake(spark, "history").root)
    history.extend(tables.note_texts(spark, tables_dir), "first")
    return history.periods()
