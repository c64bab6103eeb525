"""Runs over stored tables: replaced and corrected notes, repeated runs and stops. All notes are made up for the test."""

import uuid
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tradelake.functions.keys import TRADE_ID_COLUMNS
from tradelake.operators.notes import note_silver, parse_note_rows
from tradelake.plans.scheduled import REJECTS_TABLE, SILVER_TABLE, NoteLake, scheduled_lake_runs
from tradelake.sources import tables
from tradelake.sources.lake import Lake, shared_root


def note(*trades, fee="1,00"):
    lines = ["Data pregão", "05/03/2024", "RICO"]
    for asset, quantity in trades:
        lines += ["VISTA", asset, str(quantity), "10,00", f"{quantity * 10},00", "D"]
    return "\n".join([*lines, fee, "Taxa de liquidação", ""])


def files(spark, *rows):
    rows = [(f"/notes/{folder}/{name}", name, datetime(2024, 1, day), text) for folder, name, day, text in rows]
    return spark.createDataFrame(rows, "file_path string, source_file string, modified_at timestamp, text string")


@pytest.fixture
def stored(spark):
    return NoteLake(spark, f"{shared_root(spark)}/scheduled-{uuid.uuid4().hex[:8]}")


def trades(df):
    return sorted((r.asset, r.quantity, float(r.allocated_total_fees)) for r in df.collect())


FIRST = [("a", "n1.txt", 1, note(("ACME", 1), ("BETA", 3))), ("a", "n2.txt", 2, note(("GAMA", 5))), ("a", "bad.txt", 2, "no note")]
SECOND = [*FIRST, ("b", "n1.txt", 9, note(("ACME", 1))), ("b", "bad.txt", 9, note(("DELTA", 2))), ("a", "n3.txt", 9, note(("ACME", 7)))]
AFTER = [("ACME", 1, 1.0), ("ACME", 7, 1.0), ("DELTA", 2, 1.0), ("GAMA", 5, 1.0)]
# Gold keeps both trades of the first n1.txt: with its new fee share, ACME has another id.
GOLD = sorted([*AFTER, ("ACME", 1, 0.25), ("BETA", 3, 0.75)])


def test_a_run_replaces_silver_and_adds_to_gold(spark, stored):
    stored.run(files(spark, *FIRST), "monday")
    assert [r.source_file for r in stored.rejected_notes().collect()] == ["bad.txt"]
    assert trades(stored.gold_trades()) == trades(stored.silver()) == [("ACME", 1, 0.25), ("BETA", 3, 0.75), ("GAMA", 5, 1.0)]
    stored.run(files(spark, *SECOND), "tuesday")
    for repeated in ("tuesday", "wednesday"):
        assert trades(stored.silver()) == AFTER and trades(stored.gold_trades()) == GOLD
        assert stored.rejected_notes().count() == 0
        members = [r.asset for r in stored.gold.dimension("asset").collect()]
        assert sorted(members) == ["ACME", "BETA", "DELTA", "GAMA"]
        stored.run(files(spark, *SECOND), repeated)  # neither a repeated run nor one over the same files changes anything


def test_a_run_without_trades_leaves_silver(spark, stored):
    stored.run(files(spark, *FIRST), "monday")
    stored.run(files(spark, ("a", "bad.txt", 2, "no note")), "tuesday")
    assert stored.silver().count() == 3 and stored.gold_trades().count() == 3
    assert stored.lake.published_run(REJECTS_TABLE) == "tuesday" and stored.lake.published_run(SILVER_TABLE) == "monday"


@pytest.mark.parametrize("at", ["rejects written", "silver written", "silver", "staged", "dimensions", "fact_staged"])
def test_a_stopped_run_loses_nothing(spark, stored, monkeypatch, at):
    stored.run(files(spark, *FIRST), "monday")
    before = trades(stored.silver())

    def stop(run_id, step):
        if step == at:
            raise InterruptedError

    def record(lake, name, *rest):
        if at == {REJECTS_TABLE: "rejects written", SILVER_TABLE: "silver written"}[name]:
            raise InterruptedError
        return recorded(lake, name, *rest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        recorded = Lake._record
        patch.setattr(Lake, "_record", record)
        stored.run(files(spark, *SECOND), "tuesday", on_step=stop)
    assert trades(stored.silver()) == (before if "written" in at else AFTER)
    again = NoteLake(spark, stored.lake.root)
    # The next run may be another one: it first brings to gold what the stopped one had published.
    again.run(files(spark, *SECOND), "wednesday" if at == "silver" else "tuesday")
    assert trades(again.silver()) == AFTER and trades(again.gold_trades()) == GOLD


def test_yearly_runs_over_the_note_table(spark, sf_small):
    texts = tables.note_texts(spark, sf_small)
    by_file = defaultdict(list)
    for row in note_silver(parse_note_rows(texts.select("file_path", "source_file", "text"))).collect():
        by_file[row.file_path].append(row)
    listed = [(r.modified_at.astimezone(timezone.utc).year, r.modified_at, r.file_path, r.source_file)
              for r in texts.select("modified_at", "file_path", "source_file").collect()]
    gold = {}
    for year in sorted({f[0] for f in listed}):
        latest = {}
        for _, _, path, name in sorted(f for f in listed if f[0] <= year):
            latest[name] = path
        rows = defaultdict(list)
        for path in latest.values():
            for row in by_file[path]:
                rows[tuple(row[c] for c in TRADE_ID_COLUMNS)].append((row.asset, row.quantity, row.allocated_total_cost))
        gold |= rows
    want = sorted((a, q, c is None, c or 0.0) for rows in gold.values() for a, q, c in rows)
    got = sorted((r.asset, r.quantity, r.allocated_total_cost is None, r.allocated_total_cost or 0.0) for r in scheduled_lake_runs(spark, sf_small).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], rel=1e-9)


def test_a_run_parses_only_new_and_changed_files(spark, stored, monkeypatch):
    parsed = []

    def parse(rows, *rest):
        parsed.append(sorted(r.file_path for r in rows.select("file_path").collect()))
        return parse_note_rows(rows, *rest)

    monkeypatch.setattr("tradelake.plans.scheduled.notes.parse_note_rows", parse)
    stored.run(files(spark, *FIRST), "monday")
    stored.run(files(spark, *SECOND), "tuesday")
    corrected = [("a", "n2.txt", 2, note(("GAMA", 6))) if f[1] == "n2.txt" else f for f in SECOND]
    stored.run(files(spark, *corrected), "wednesday")
    assert parsed[1:] == [["/notes/a/n3.txt", "/notes/b/bad.txt", "/notes/b/n1.txt"], ["/notes/a/n2.txt"]]
    assert trades(stored.silver()) == sorted([*AFTER[:3], ("GAMA", 6, 1.0)])
    assert trades(stored.gold_trades()) == sorted([*GOLD, ("GAMA", 6, 1.0)])
