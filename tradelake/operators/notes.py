"""Note extraction: bronze note text to typed trades, as one narrow Spark stage.

A note is laid out one value per line, and values are found by position:
the trading date is the line after the date label, a trade starts at a market
anchor line and its quantity is the first later all-digit line, followed by
price, gross value and a D/C indicator; the asset name is the nearest line
before the quantity that is not an observation marker; each fee value is the
line just before its label.

Each note is one row, so the whole parse runs inside that row with Spark's
array and higher-order functions: the text is split into an array of
stripped lines, positions of interest are collected with ``transform`` and
``filter``, and only the finished trades are exploded. There is no shuffle
and no Python worker; a hot account or a note with hundreds of trades costs
no more than its own text.

Rules where the layout is ambiguous (kept stable on purpose):

* only the last date label and the last occurrence of each fee label count;
* a quantity printed with a thousands dot is not all digits, so the search
  runs on to the next trade's quantity and that trade is emitted twice
  (``audit_notes`` flags it);
* any indicator other than ``D`` is a sale;
* a note is rejected whole, with a reason, when its broker or date is missing
  or malformed or a price, gross value or fee is not a number; dropping only
  the bad trade would distort the other trades' weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.amounts import MONEY, br_amount, br_date, fee_amount
from tradelake.functions.names import base_name
from tradelake.functions.text import collapse_ws, is_ascii_digits, split_lines
from tradelake.layout import DEFAULT_LAYOUT, NoteLayout
from tradelake.operators.allocation import with_allocation
from tradelake.sources.schemas import FEES, NOTE_SILVER, SUM_MONEY

REJECT_REASONS = ("no_brokerage", "no_date", "bad_date", "bad_number")

_THOUSANDS_QTY = r"^[0-9]{1,3}(\.[0-9]{3})+\z"


def _positions(lines: Column, pred) -> Column:
    """1-based positions of the lines that satisfy ``pred``, ascending."""
    return F.array_compact(F.transform(lines, lambda line, i: F.when(pred(line), i + 1)))


def _line_at(lines: Column, pos: Column) -> Column:
    return F.try_element_at(lines, pos)


def with_lines(notes: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``lines``: the note's stripped lines (see ``split_lines``)."""
    return notes.withColumn("lines", split_lines(F.col(text_col)))


def note_lines(notes: DataFrame) -> DataFrame:
    """One row per line: ``file_path, pos, line`` with 1-based ``pos``."""
    return with_lines(notes).select(
        "file_path", F.posexplode("lines").alias("pos0", "line")
    ).select("file_path", (F.col("pos0") + 1).cast("int").alias("pos"), "line")


def _is_marker(line: Column, layout: NoteLayout) -> Column:
    return line.isin(*layout.markers)


def _last_label_pos(lines: Column, label: str) -> Column:
    return F.array_max(_positions(lines, lambda line: line.contains(label)))


def _fee(lines: Column, label: str) -> Column:
    pos = _last_label_pos(lines, label)
    value = fee_amount(_line_at(lines, pos - 1))
    return F.when(pos.isNull() | (pos <= 1), F.lit(0).cast(MONEY)).otherwise(value)


def _candidates(lines: Column, layout: NoteLayout) -> Column:
    """Array of candidate trades, one per anchor line, in anchor order.

    Reads the materialised columns ``anchors`` and ``digits`` (ascending
    1-based positions of anchor lines and all-digit lines). The first digit
    line after each anchor is found by sorting both position lists together
    (n log n, instead of searching the digit list once per anchor): the j-th
    anchor at merged index k has k - j digit lines before it, so its
    quantity line is digit number k - j + 1.
    """
    anchors, digits, n = F.col("anchors"), F.col("digits"), F.col("line_count")
    merged = F.array_sort(
        F.concat(
            F.transform(anchors, lambda a: F.struct(a.alias("p"), F.lit(0).alias("kind"))),
            F.transform(digits, lambda d: F.struct(d.alias("p"), F.lit(1).alias("kind"))),
        )
    )
    anchor_index = F.array_compact(F.transform(merged, lambda x, k: F.when(x["kind"] == 0, k)))

    def locate(k: Column, j: Column) -> Column:
        first = F.try_element_at(digits, k - j + 1)
        return F.struct(
            F.element_at(anchors, j + 1).cast("int").alias("anchor_pos"),
            F.when(first + 3 <= n, first).cast("int").alias("qty_pos"),
        )

    def fields(c: Column) -> Column:
        a, q = c["anchor_pos"], c["qty_pos"]
        # Nearest non-marker line before the quantity; the anchor itself is
        # never a marker, so the search stays within [anchor, quantity).
        asset_pos = F.array_max(
            F.filter(
                F.sequence(a, q - 1),
                lambda j: ~_is_marker(_line_at(lines, j), layout),
            )
        )
        return F.struct(
            a.alias("anchor_pos"),
            q.alias("qty_pos"),
            _line_at(lines, q).alias("qty_text"),
            _line_at(lines, q + 1).alias("price_text"),
            _line_at(lines, q + 2).alias("gross_text"),
            _line_at(lines, q + 3).alias("indicator"),
            F.when(q.isNotNull(), _line_at(lines, asset_pos)).alias("asset_text"),
        )

    return F.transform(F.transform(anchor_index, locate), fields)


def _typed_trades(candidates: Column, layout: NoteLayout) -> Column:
    emitted = F.filter(candidates, lambda c: c["qty_pos"].isNotNull())
    return F.transform(
        emitted,
        lambda c: F.struct(
            c["anchor_pos"].alias("anchor_pos"),
            c["qty_pos"].alias("qty_pos"),
            F.when(c["indicator"] == layout.debit_indicator, F.lit("B"))
            .otherwise(F.lit("S"))
            .alias("operation"),
            collapse_ws(c["asset_text"]).alias("asset"),
            c["qty_text"].try_cast("bigint").alias("quantity"),
            br_amount(c["price_text"]).alias("unit_price"),
            br_amount(c["gross_text"]).alias("gross_value"),
        ),
    )


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, without a filter that reaches the parse.

    A filter on a parse result is pushed below the projections that compute
    it, inlining the whole per-note parse into the predicate (and Spark
    infers such filters for every ``explode``). Instead each row passes
    through an outer generator with a keep mark, and only the mark, which
    exists above the generator, is filtered; the parse runs once per note.
    """
    marked = F.struct(*[F.col(c) for c in df.columns], F.lit(True).alias("_keep"))
    return (
        df.select(F.inline_outer(F.when(cond, F.array(marked))))
        .where(F.col("_keep"))
        .drop("_keep")
    )


def parse_note_rows(
    notes: DataFrame, layout: NoteLayout = DEFAULT_LAYOUT, keep_lines: bool = False
) -> DataFrame:
    """Per note: headers, fees, trade candidates, typed trades and a reject reason.

    Input columns: ``file_path``, ``source_file`` and ``text``. Output adds
    ``brokerage, date_text, trading_date, line_count, date_labels, fees...,
    candidates, trades, reason`` (and ``lines`` with ``keep_lines``).
    ``reason`` is null for an accepted note. Candidates, trades and fees are
    only filled for the configured broker. Select subsets with ``rows_where``.
    """
    df = with_lines(notes.select("file_path", "source_file", "text"))
    lines = F.col("lines")
    is_broker = F.col("brokerage").isNotNull()
    df = df.select(
        "*",
        F.when(
            F.exists(lines, lambda line: line.contains(layout.broker_token)),
            F.lit(layout.broker_name),
        ).alias("brokerage"),
        F.size(lines).cast("int").alias("line_count"),
        _positions(lines, lambda line: line.contains(layout.date_label)).alias("date_labels"),
        _positions(lines, lambda line: line.isin(*layout.anchors)).alias("anchors"),
        _positions(lines, is_ascii_digits).alias("digits"),
    )
    label_pos = F.array_max(F.col("date_labels"))
    date_text = F.when(label_pos < F.col("line_count"), _line_at(lines, label_pos + 1))
    df = df.select(
        "*",
        date_text.alias("date_text"),
        F.when(is_broker, _fee(lines, layout.settlement_label)).alias("settlement_fee"),
        F.when(is_broker, _fee(lines, layout.emoluments_label)).alias("emoluments"),
        F.when(is_broker, F.lit(0).cast(MONEY)).alias("brokerage_fee"),
        F.when(is_broker, _fee(lines, layout.transfer_label)).alias("asset_transfer_fee"),
        F.when(is_broker, _candidates(lines, layout)).alias("candidates"),
    ).drop("anchors", "digits")
    df = df.withColumns(
        {
            "trading_date": br_date(F.col("date_text")),
            "trades": _typed_trades(F.col("candidates"), layout),
        }
    )
    bad_number = F.exists(
        F.col("trades"),
        lambda t: t["unit_price"].isNull() | t["gross_value"].isNull(),
    ) | F.exists(
        F.array(*[F.col(f) for f in FEES]), lambda v: v.isNull()
    )
    reason = (
        F.when(F.col("brokerage").isNull(), F.lit("no_brokerage"))
        .when(F.size("date_labels") == 0, F.lit("no_date"))
        .when(F.col("date_text").isNull() | F.col("trading_date").isNull(), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )
    df = df.withColumn("reason", reason)
    return df if keep_lines else df.drop("lines")


def note_headers(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "file_path", "source_file", "brokerage", "date_text", "trading_date", "line_count"
    )


def rejected_notes(parsed: DataFrame) -> DataFrame:
    return rows_where(parsed.select("file_path", "source_file", "reason"), F.col("reason").isNotNull())


def accepted_notes(parsed: DataFrame) -> DataFrame:
    return rows_where(parsed, F.col("reason").isNull())


def note_fees(parsed: DataFrame) -> DataFrame:
    return rows_where(parsed.select("file_path", "brokerage", *FEES), F.col("brokerage").isNotNull()).drop(
        "brokerage"
    )


def trade_candidates(parsed: DataFrame) -> DataFrame:
    """One row per anchor line of the broker's notes, with the raw field lines."""
    # Candidates are null for other brokers, so the generator drops them.
    # ``inline_outer`` yields the struct fields as columns directly (no
    # per-field extraction to copy the parse), and as an outer generator it
    # gets no inferred filter pushed into the parse. Notes of other brokers
    # and notes without anchors give one all-null row, dropped here.
    return parsed.select("file_path", F.inline_outer("candidates")).where(
        F.col("anchor_pos").isNotNull()
    )


def parsed_trades(parsed: DataFrame) -> DataFrame:
    """Typed trades of accepted notes, numbered 1.. in anchor order per note."""
    accepted = accepted_notes(parsed)
    return accepted.select(
        "file_path",
        F.coalesce(F.col("source_file"), base_name(F.col("file_path"))).alias("source_file"),
        "trading_date",
        "brokerage",
        *FEES,
        F.aggregate(
            F.col("trades"),
            F.lit(0).cast(SUM_MONEY),
            lambda acc, t: (acc + t["gross_value"]).cast(SUM_MONEY),
        ).alias("note_gross"),
        F.posexplode("trades").alias("pos0", "t"),
    ).select(
        "file_path",
        "source_file",
        (F.col("pos0") + 1).cast("int").alias("trade_seq"),
        "trading_date",
        "brokerage",
        "t.operation",
        "t.asset",
        "t.quantity",
        "t.unit_price",
        "t.gross_value",
        *FEES,
        "note_gross",
    )


PARSED_TRADE_COLUMNS = [
    "file_path",
    "source_file",
    "trade_seq",
    "trading_date",
    "brokerage",
    "operation",
    "asset",
    "quantity",
    "unit_price",
    "gross_value",
    *FEES,
]


def parse_notes(parsed: DataFrame) -> DataFrame:
    return parsed_trades(parsed).select(*PARSED_TRADE_COLUMNS)


def note_silver(parsed: DataFrame) -> DataFrame:
    """Silver rows of bronze notes: parsed trades with the note's fees allocated.

    Each file is its own note; its gross total is summed inside the note's
    row before exploding, so no shuffle is needed.
    """
    trades = parsed_trades(parsed)
    return with_allocation(trades, F.col("note_gross")).select(
        *[f.name for f in NOTE_SILVER.fields]
    )


def amounts_of_lines(notes: DataFrame) -> DataFrame:
    """Distinct note lines that contain an ASCII digit, read as amounts."""
    lines = note_lines(notes).select("line").where(F.col("line").rlike("[0-9]")).distinct()
    return lines.select("line", br_amount(F.col("line")).alias("amount"))


def dates_of_headers(parsed: DataFrame) -> DataFrame:
    return (
        rows_where(parsed.select("date_text"), F.col("date_text").isNotNull())
        .distinct()
        .select("date_text", br_date(F.col("date_text")).alias("trading_date"))
    )


def normalized_assets(parsed: DataFrame) -> DataFrame:
    return (
        trade_candidates(parsed)
        .select("asset_text")
        .where(F.col("asset_text").isNotNull())
        .distinct()
        .select("asset_text", collapse_ws(F.col("asset_text")).alias("asset"))
    )


def layout_flags(parsed: DataFrame, layout: NoteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Accepted notes whose layout quirks may have distorted their trades.

    Flags: several date labels; a thousands-dot quantity skipped between an
    anchor and its quantity line; two anchors sharing one quantity line; an
    odd asset (empty, a market word, or no letter or digit); a zero gross.
    ``parsed`` must come from ``parse_note_rows(..., keep_lines=True)``.
    """
    lines = F.col("lines")
    emitted = F.filter(F.col("candidates"), lambda c: c["qty_pos"].isNotNull())
    thousands = F.exists(
        emitted,
        lambda c: F.exists(
            F.slice(lines, c["anchor_pos"] + 1, F.greatest(c["qty_pos"] - c["anchor_pos"] - 1, F.lit(0))),
            lambda line: line.rlike(_THOUSANDS_QTY),
        ),
    )
    qty = F.transform(emitted, lambda c: c["qty_pos"])
    odd_asset = F.exists(
        F.col("trades"),
        lambda t: (t["asset"] == "")
        | t["asset"].isin(*layout.anchors)
        | ~t["asset"].rlike(r"[\p{L}\p{N}]"),
    )
    gross_sum = F.aggregate(
        F.col("trades"),
        F.lit(0).cast(SUM_MONEY),
        lambda acc, t: (acc + t["gross_value"]).cast(SUM_MONEY),
    )
    flags = accepted_notes(parsed).select(
        "file_path",
        (F.size("date_labels") > 1).alias("multiple_dates"),
        F.coalesce(thousands, F.lit(False)).alias("thousands_quantity"),
        (F.size(F.array_distinct(qty)) < F.size(qty)).alias("shared_quantity"),
        F.coalesce(odd_asset, F.lit(False)).alias("odd_asset"),
        ((F.size("trades") > 0) & (gross_sum == 0)).alias("zero_gross"),
    )
    any_flag = (
        F.col("multiple_dates")
        | F.col("thousands_quantity")
        | F.col("shared_quantity")
        | F.col("odd_asset")
        | F.col("zero_gross")
    )
    return flags.where(any_flag)
