"""The history of trades against a replay of the note files one by one. The notes in the first test are made up for it."""

import uuid
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tradelake.operators.notes import note_silver, parse_note_rows
from tradelake.plans.history import CHANGES, RUNS, STATE, TradeHistory, gold_history
from tradelake.sources import tables
from tradelake.sources.lake import Lake, shared_root


def note(*trades):
    lines = ["Data pregão", "05/03/2024", "RICO"]
    for asset, quantity in trades:
        lines += ["VISTA", asset, str(quantity), "10,00", f"{quantity * 10},00", "D"]
    return "\n".join([*lines, "0,00", "Taxa de liquidação", ""])


def day(number):
    return datetime(2024, 1, number)


FILES = [
    ("/a/n1", "n1", day(1), note(("ACME", 1), ("BETA", 3))),
    ("/b/n1", "n1", day(3), note(("ACME", 1), ("BETA", 3))),  # a copy changes nothing
    ("/c/n1", "n1", day(5), note(("ACME", 1), ("BETA", 4))),
    ("/d/n1", "n1", day(7), "no note"),
    ("/e/n1", "n1", day(9), note(("ACME", 1))),
    ("/a/n2", "n2", day(2), note(("GAMA", 5))),
    ("/b/n2", "n2", day(2), note(("GAMA", 6))),  # of one time, the larger path counts
]
WANT = [
    ("ACME", 1, 1, 7), ("ACME", 1, 9, None), ("BETA", 3, 1, 5), ("BETA", 4, 5, 7), ("GAMA", 6, 2, None),
]


@pytest.mark.parametrize("stops", [[9], [2, 4, 8, 9]])
def test_history_grows_run_by_run(spark, stops, monkeypatch):
    history = TradeHistory(spark, f"{shared_root(spark)}/history-{uuid.uuid4().hex[:8]}")
    rows = spark.createDataFrame(FILES, "file_path string, source_file string, modified_at timestamp, text string")
    append, fail = Lake.append, [True]

    def stop_once(self, df, name, partition_by=None):
        if name == RUNS and fail.pop():
            raise InterruptedError
        append(self, df, name, partition_by)

    if len(stops) > 1:  # a run that stops after its changes are written counts only once it is done again
        monkeypatch.setattr(Lake, "append", stop_once)
        with pytest.raises(InterruptedError):
            history.extend(rows.where(F.col("modified_at") <= day(stops[0])), str(stops[0]))
        assert history.changes().count() == 0 and history.lake.exists(CHANGES)
        monkeypatch.undo()
    for last in stops:
        for run_id in (str(last), str(last), f"{last} again"):
            history.extend(rows.where(F.col("modified_at") <= day(last)), run_id)
    found = [(r.asset, r.quantity, r.known_from.day, r.known_to and r.known_to.day) for r in history.periods().collect()]
    assert sorted(found, key=str) == sorted(WANT, key=str)
    for number in range(1, 11):
        known = {(a, q) for a, q, since, to in WANT if since <= number and (to is None or to > number)}
        assert {(r.asset, r.quantity) for r in history.trades_at(day(number)).collect()} == known
    assert {r.asset: r.known_from.day for r in history.members("asset").collect()} == {"ACME": 1, "BETA": 1, "GAMA": 2}


def test_gold_history(spark, sf_small):
    texts = tables.note_texts(spark, sf_small)
    silver = defaultdict(dict)
    for r in note_silver(parse_note_rows(texts.select("file_path", "source_file", "text"))).collect():
        silver[r.file_path][r.trade_seq] = tuple(r[c] for c in STATE)
    times, open_rows, want = {}, {}, []
    for f in sorted(texts.select("file_path", "source_file", "modified_at").collect(), key=lambda f: (f.modified_at, f.file_path)):
        assert times.get(f.source_file) != f.modified_at
        times[f.source_file] = f.modified_at
        now = silver[f.file_path]
        for key in [k for k in open_rows if k[0] == f.source_file and now.get(k[1]) != open_rows[k][1]]:
            since, state = open_rows.pop(key)
            want.append((*key, since, f.modified_at, *state))
        for seq, state in now.items():
            open_rows.setdefault((f.source_file, seq), (f.modified_at, state))
    want += [(*key, since, None, *state) for key, (since, state) in open_rows.items()]
    assert want and sorted(map(tuple, gold_history(spark, sf_small).collect()), key=str) == sorted(want, key=str)
