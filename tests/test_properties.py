"""Laws of allocation and ranking on small random inputs built here."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake.operators.allocation import allocate_trades
from tradelake.operators.ranking import global_rank
from tradelake.sources.schemas import NOTE_TRADES

money = st.integers(min_value=0, max_value=10_000_00).map(lambda c: Decimal(c) / 100)
trade = st.tuples(st.sampled_from(["n1.txt", "n2.txt", "n3.txt"]), st.integers(1, 6), st.sampled_from("BS"), money)
fees = st.tuples(money, money, st.one_of(st.none(), money), money)


def _feed(spark, trades, note_fees):
    rows = []
    for name, seq, op, gross in trades:
        s, e, b, t = note_fees[name]
        rows.append((name, seq, None, "RICO", op, "ACME ON", 1, gross, gross, s, e, b, t, None))
    # Repeat every row once: copies of one trade must count once.
    return spark.createDataFrame(rows + rows, NOTE_TRADES)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=12, unique_by=lambda t: (t[0], t[1])), fees, fees, fees)
def test_weights_sum_to_one_and_fees_are_conserved(spark, trades, f1, f2, f3):
    note_fees = {"n1.txt": f1, "n2.txt": f2, "n3.txt": f3}
    silver = allocate_trades(_feed(spark, trades, note_fees)).collect()
    assert len(silver) == len(trades)
    by_note = {}
    for r in silver:
        by_note.setdefault(r.source_file, []).append(r)
    for name, rows in by_note.items():
        if any(r.weight is None for r in rows):
            assert all(r.weight is None and r.allocated_total_cost is None for r in rows)
            assert sum(r.gross_value for r in rows) == 0
            continue
        assert abs(sum(r.weight for r in rows) - 1) < 1e-9
        total = float(rows[0].total_fees)
        assert abs(sum(r.allocated_total_fees for r in rows) - total) <= 1e-6 + 1e-9 * total


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abcÁ ", max_size=3)), min_size=1, max_size=40))
def test_global_rank_is_gapless_and_ordered(spark, values):
    df = spark.createDataFrame([(i, k, s) for i, (k, s) in enumerate(values)], "id int, k int, s string")
    order = [F.col("k").asc(), F.col("s").asc(), F.col("id").asc()]
    got = [(r.row_rank, r.id) for r in global_rank(df.repartition(3), order).collect()]
    want = sorted(range(len(values)), key=lambda i: (values[i][0], values[i][1].encode("utf-8"), i))
    assert sorted(got) == [(rank + 1, i) for rank, i in enumerate(want)]


def test_global_rank_of_many_rows_with_other_columns(spark):
    count = 1_000_000
    df = spark.range(count).select(
        F.xxhash64("id").alias("value"), "id", *[F.sha2(F.concat("id", F.lit(i)).cast("string"), 256).alias(f"other_{i}") for i in range(2)]
    )
    ranks = global_rank(df, [F.col("value"), F.col("id")]).agg(F.min("row_rank"), F.max("row_rank"), F.countDistinct("row_rank"))
    assert tuple(ranks.first()) == (1, count, count)
