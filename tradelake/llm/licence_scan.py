"""Licence detection by canonical digests, with built-in functions only.

Texts are brought to a canonical form (letter case, punctuation, copyright
lines and spelling variants do not count), and digests of whole texts are looked
up among those of known licences. What counts as a whole text is a document, a
run of paragraphs as long as a known text, a paragraph between blank lines, and
a single line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.licences import known_texts

# Spelling variants that licence texts treat as equal; the second form is kept.
SPELLINGS = {"licen[cs]": "licens", "https?": "http", "merchantibility": "merchantability", "non commercial": "noncommercial",
             "share alike": "sharealike", "sub licens": "sublicens", "copyright owner": "copyright holder"}

BLANK_LINES = r"\n[ \n]*\n"
RESULT = ["doc_id", "licence", "unit", "matches"]


def canonical(text: Column) -> Column:
    """Canonical form of a text; its line breaks stay, its copyright lines do not."""
    text = F.lower(text)
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\n]*(?:copyright(?! (?:holder|owner|notice|law|licen|interest|statement|and|or)\w*)|\(c\)|©|all rights reserved)[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for variant, kept in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{variant}", kept)
    return text


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def whole_paragraphs(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, BLANK_LINES), one_line), lambda x: x != "")


def passages(spark: SparkSession) -> Callable[[Column], Column]:
    """Digests of the known texts of several paragraphs that begin at any of a document's paragraphs."""
    rows = spark.createDataFrame(known_texts(), "licence string, text string").where("text like '%\n\n%'").select(
        whole_paragraphs(canonical(F.col("text"))).alias("parts")
    ).where("size(parts) > 1").collect()  # a fixed list of some dozen texts
    whole = {" ".join(row.parts): row.parts for row in rows}
    # A text under a title is found without it.
    texts = [(text, parts) for text, parts in whole.items() if not any(text != x and text.endswith(x) for x in whole)]
    digest = lambda text: hashlib.md5(text.encode()).hexdigest()
    firsts = sorted({digest(parts[0]) for _, parts in texts})
    known = F.array(*(
        F.struct(F.lit(len(parts)).alias("size"), F.lit(digest(text)).alias("digest"))
        for text, parts in sorted(texts, key=lambda x: -len(x[0]))
    ))

    def search(parts: Column) -> Column:
        heads = F.filter(F.transform(parts, lambda x, i: F.when(F.md5(x).isin(firsts), i + 1)), lambda i: i.isNotNull())
        # The longest text that begins at a paragraph counts.
        longest = lambda i: F.get(F.filter(known, lambda k: F.md5(F.concat_ws(" ", F.slice(parts, i, k["size"]))) == k["digest"]), F.lit(0))
        found = F.filter(F.transform(heads, longest), lambda k: k.isNotNull())
        return F.transform(found, lambda k: F.struct(F.lit("2 passage").alias("unit"), k["digest"].alias("digest")))

    return search


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known licence texts and notices in each document.

    Returns ``doc_id, licence`` (SPDX identifier), ``unit`` (``document``,
    ``passage``, ``paragraph`` or ``line``: the largest whole text that is the licence) and
    ``matches`` (how many such units). Documents without a known text, and null
    and empty texts, have no row. Repeated rows of a document add up; other
    columns are ignored.
    """
    spark = docs.sparkSession
    known = (
        spark.createDataFrame(known_texts(), "licence string, text string")
        .select(one_line(canonical(F.col("text"))).alias("text"), "licence")
        .groupBy(F.md5("text").alias("digest")).agg(F.min("licence").alias("licence"), F.max(F.length("text")).alias("size"))
    )
    longest = max(len(text) for _, text in known_texts())

    def units(name: str, parts: Column) -> Column:
        # No known text is longer than the longest one, so longer units need no digest.
        texts = F.filter(F.transform(parts, one_line), lambda x: (x != "") & (F.length(x) <= longest))
        return F.transform(texts, lambda x: F.struct(F.lit(name).alias("unit"), F.md5(x).alias("digest")))

    # Canonical text may only mention a licence where the original does; all others are skipped early.
    said = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        F.col("text").rlike("(?i)licen[cs]e|permission|redistribut|spdx|distributed under|released under|available under")
    )
    text = F.col("canonical")
    found = (
        said.select("doc_id", canonical(F.col("text")).alias("canonical"))
        .select("doc_id", "canonical", whole_paragraphs(text).alias("parts"))
        .select("doc_id", F.explode(F.concat(
            units("1 document", F.array(text)), passages(spark)(F.col("parts")), units("3 paragraph", F.col("parts")),
            units("4 line", F.split(text, "\n")),
        )).alias("found"))
        .select("doc_id", "found.*")
        .join(F.broadcast(known), "digest")  # a fixed list of some thousand digests
    )
    return (
        found.groupBy("doc_id", "licence", "unit").agg(F.count(F.lit(1)).alias("matches"))
        .groupBy("doc_id", "licence").agg(F.min(F.struct("unit", "matches")).alias("first"))
        .select("doc_id", "licence", F.split("first.unit", " ")[1].alias("unit"), "first.matches")
    )
