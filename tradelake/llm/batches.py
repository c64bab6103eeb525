"""Documents dealt into batches of bounded size, and the exchange that compares hashes between batches.

Comparing every passage or n-gram of a corpus as one row each would cost far
more than the work itself. Instead, documents are grouped into batches; a
batch sends its hashes to shards as packed arrays, and gets one answer per
hash back. A batch is a fixed set of documents, so a task that runs again
after an executor was lost sends and expects the same arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.textbytes import as_bytes

BATCH_BYTES = 4_000_000
PIECE_BYTES = 400_000
TEXTS = "batch int, doc_ids binary, sizes binary, texts binary, bytes long"


def in_batches(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Batches of about four megabytes of text in compressed parts (``TEXTS``), and the corpus size in bytes."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = max(1, math.ceil(total / BATCH_BYTES))
    batch = F.pmod(F.xxhash64(F.col(id_col).cast("long"), F.lit(17)), F.lit(count)).cast("int")
    rows = docs.select(
        batch.alias("batch"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    return rows.mapInArrow(_compress, TEXTS), total


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = batch.column("batch").to_numpy()
        rows = []
        order = np.argsort(numbers, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1) if len(order) else []:
            part = batch.take(pa.array(own))
            data, starts = as_bytes(part.column("text"))
            packed = pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b""
            rows.append((int(numbers[own[0]]), pack(part.column("doc_id").to_numpy(), "<i8"), pack(np.diff(starts), "<i8"), packed, len(data)))
        if rows:
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                [x.split()[0] for x in TEXTS.split(", ")],
            )


def sorted_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids of a batch in ascending order, with the texts' bytes and offsets."""
    ids, _ = unpack(table.column("doc_ids"), "<i8")
    sizes, _ = unpack(table.column("sizes"), "<i8")
    data = b"".join(
        pa.decompress(text.as_buffer(), size, "zstd", asbytes=True) if size else b""
        for text, size in zip(table.column("texts"), table.column("bytes").to_pylist(), strict=True)
    )
    offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64))
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, pa.py_buffer(data)])
    order = np.argsort(ids, kind="stable")
    data, starts = as_bytes(texts.take(pa.array(order)))
    return ids[order], data, starts


def pieces(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with a few hundred kilobytes each, whose arrays stay in the processor's cache."""
    at, count = 0, len(starts) - 1
    while at < count:
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES, "right")) - 1)
        yield at, min(upto, count)
        at = upto


def by_shard(shards: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of elements by shard, and the bounds of each shard in it."""
    order = np.argsort(shards.astype(np.uint16 if count <= 1 << 16 else np.uint32), kind="stable")
    return order, np.searchsorted(shards[order], np.arange(count + 1))


def pack(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values, dtype=kind).tobytes()


def unpack(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a binary column end to end, and how many each row has."""
    parts = [np.frombuffer(x.as_buffer(), dtype=kind) for x in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind), np.array([len(x) for x in parts], dtype=np.int64)
