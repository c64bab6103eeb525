"""Runnable jobs over the tables ``documents`` and ``embeddings``: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import language_model, languages, licence_scan, near_duplicates, packing, repeats, secrets, sentencepieces, vectors, whitening, window_packing


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def share_of(id_col: str, parts: int) -> F.Column:
    """A stable pseudo-random part number of an id, to hold rows out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 50-byte strings of earlier documents leave of each document, as counts and a digest."""
    return repeats.repeated_passages(documents(spark, tables_dir), length=50).drop("kept")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(documents(spark, tables_dir), tokenizer, size=1024, end_id=2)


def pack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training windows of 4096 tokens without padding."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return window_packing.pack_windows(documents(spark, tables_dir), tokenizer, size=4096, end_id=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = share_of("doc_id", 4) == 2
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", (share_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages", "shares")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), words=2, similarity=0.8)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are, contain or refer to."""
    return licence_scan.find_licences(documents(spark, tables_dir))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    rows = embeddings(spark, tables_dir)
    return vectors.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of at least 0.93."""
    return vectors.near_vectors(embeddings(spark, tables_dir), closeness=0.93)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every vector."""
    return whitening.whiten(embeddings(spark, tables_dir), components=16)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    scored = language_model.score_texts(documents(spark, tables_dir), trained=share_of("doc_id", 5) != 1)
    return scored.withColumn("held_out", share_of("doc_id", 5) == 1)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encode_texts(documents(spark, tables_dir), model)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, told from look-alikes by a forest trained on labelled findings."""
    forest = secrets.train_secret_forest(spark, secrets.starter_findings())
    return secrets.find_secrets(documents(spark, tables_dir), forest)
