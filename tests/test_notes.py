"""Note extraction on small notes built here; every note text is made up for the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelake.operators import notes
from tradelake.operators.allocation import with_allocation

GOLDEN = [
    "NOTA DE NEGOCIAÇÃO",
    "Data pregão",
    "05/03/2024",
    "RICO CORRETORA",
    "VISTA",
    "ACME   ON",
    "N1",
    "100",
    "10,00",
    "1.000,00",
    "D",
    "FRACIONARIO",
    "\tBETA S/A  PN ",
    "@",
    "EJ",
    "5",
    "20,50",
    "102,50",
    "C",
    "VISTA",
    "ACME ON",
    "100",
    "10,00",
    "1.000,00",
    "D",
    "1,50 D",
    "Taxa de liquidação",
    "0,30",
    "Emolumentos",
    "0,00",
    "Taxa de Transf. de Ativos",
]


def _notes(spark, texts):
    rows = [(f"/bronze/n{i}/NotaNegociacao-1-{i}.txt", f"NotaNegociacao-1-{i}.txt", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, source_file string, text string")


def _trades(spark, texts):
    parsed = notes.parse_note_rows(_notes(spark, texts))
    return notes.parse_notes(parsed).orderBy("file_path", "trade_seq").collect()


def test_golden_note_gives_three_trades(spark):
    rows = _trades(spark, ["\n".join(GOLDEN)])
    got = [(r.trade_seq, r.operation, r.asset, r.quantity, r.unit_price, r.gross_value) for r in rows]
    assert got == [
        (1, "B", "ACME ON", 100, Decimal("10.00"), Decimal("1000.00")),
        (2, "S", "BETA S/A PN", 5, Decimal("20.50"), Decimal("102.50")),
        (3, "B", "ACME ON", 100, Decimal("10.00"), Decimal("1000.00")),
    ]
    first = rows[0]
    assert str(first.trading_date) == "2024-03-05" and first.brokerage == "RICO"
    assert (first.settlement_fee, first.emoluments, first.brokerage_fee, first.asset_transfer_fee) == (
        Decimal("1.50"), Decimal("0.30"), Decimal("0.00"), Decimal("0.00"),
    )


def test_line_endings_and_padding_do_not_change_the_result(spark):
    base = "\n".join(GOLDEN)
    variants = [
        base,
        base + "\n",
        "\r\n".join(GOLDEN) + "\r\n",
        "\r".join(GOLDEN),
        "\n".join(f" \t{line}  " for line in GOLDEN),
    ]
    rows = _trades(spark, variants)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, []).append((r.asset, r.quantity, r.gross_value, r.settlement_fee))
    assert len(by_file) == len(variants)
    assert len({tuple(v) for v in by_file.values()}) == 1


def test_note_lines_keep_blank_lines_and_drop_one_final_break(spark):
    df = notes.note_lines(_notes(spark, ["a\r\n\r\n b \n", "", None]))
    assert [(r.pos, r.line) for r in df.orderBy("pos").collect()] == [(1, "a"), (2, ""), (3, "b")]


@pytest.mark.parametrize(
    "edit, reason",
    [
        (lambda ls: [x for x in ls if "RICO" not in x], "no_brokerage"),
        (lambda ls: [x for x in ls if x != "Data pregão"], "no_date"),
        (lambda ls: ["31/02/2024" if x == "05/03/2024" else x for x in ls], "bad_date"),
        (lambda ls: ["10,0x" if x == "10,00" else x for x in ls], "bad_number"),
        (lambda ls: ["1,50 X" if x == "1,50 D" else x for x in ls], "bad_number"),
    ],
)
def test_rejected_notes_give_a_reason_and_no_trades(spark, edit, reason):
    parsed = notes.parse_note_rows(_notes(spark, ["\n".join(edit(list(GOLDEN)))]))
    assert [r.reason for r in notes.rejected_notes(parsed).collect()] == [reason]
    assert notes.parse_notes(parsed).count() == 0


def test_broker_token_matches_inside_words(spark):
    lines = [x for x in GOLDEN if "RICO" not in x] + ["HISTORICO"]
    assert len(_trades(spark, ["\n".join(lines)])) == 3


def test_unpadded_dates_are_read(spark):
    lines = ["5/3/2024" if x == "05/03/2024" else x for x in GOLDEN]
    assert str(_trades(spark, ["\n".join(lines)])[0].trading_date) == "2024-03-05"


def test_thousands_quantity_repeats_the_next_trade_and_is_flagged(spark):
    lines = list(GOLDEN)
    lines[7] = "1.000"
    texts = _notes(spark, ["\n".join(lines)])
    rows = notes.parse_notes(notes.parse_note_rows(texts)).orderBy("trade_seq").collect()
    # The first anchor's search runs on to the second trade's quantity.
    assert [(r.asset, r.quantity) for r in rows] == [
        ("BETA S/A PN", 5), ("BETA S/A PN", 5), ("ACME ON", 100),
    ]
    flags = notes.layout_flags(notes.parse_note_rows(texts, keep_lines=True)).collect()
    assert len(flags) == 1 and flags[0].thousands_quantity and flags[0].shared_quantity


def test_cut_off_trade_is_dropped(spark):
    lines = GOLDEN[:24]  # ends with the third trade's gross value
    rows = _trades(spark, ["\n".join(lines) + "\n"])
    assert [r.trade_seq for r in rows] == [1, 2]


def test_missing_asset_line_takes_the_anchor(spark):
    lines = [x for x in GOLDEN if x != "ACME   ON"]
    rows = _trades(spark, ["\n".join(lines)])
    assert rows[0].asset == "VISTA"


def test_allocation_of_the_golden_note(spark):
    parsed = notes.parse_note_rows(_notes(spark, ["\n".join(GOLDEN)]))
    silver = notes.note_silver(parsed).orderBy("trade_seq").collect()
    weights = [r.weight for r in silver]
    assert weights == pytest.approx([1000 / 2102.5, 102.5 / 2102.5, 1000 / 2102.5], rel=1e-12)
    assert sum(r.allocated_total_fees for r in silver) == pytest.approx(1.80, rel=1e-12)
    assert silver[1].allocated_total_cost == pytest.approx(102.5 - 1.8 * 102.5 / 2102.5, rel=1e-12)


def test_zero_gross_note_has_null_weights(spark):
    df = spark.createDataFrame(
        [("n", 1, "B", Decimal("0.00"), Decimal("1.00"))],
        "source_file string, trade_seq int, operation string, gross_value decimal(18,2), settlement_fee decimal(18,2)",
    ).withColumns({f: F.lit(0).cast("decimal(18,2)") for f in ("emoluments", "brokerage_fee", "asset_transfer_fee")})
    row = with_allocation(df, F.lit(0).cast("decimal(28,2)")).collect()[0]
    assert row.weight is None and row.allocated_total_cost is None
