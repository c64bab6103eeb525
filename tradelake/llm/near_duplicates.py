"""Groups of near-duplicate documents by MinHash signatures and an inverted join on their coordinates.

1. Each document's set of word shingles gets a signature of ``COORDINATES``
   least hashes. Documents with equal sets are one from here on.
2. Documents are posted under their (coordinate, value) pairs. Two sets of the
   wanted similarity agree in at least ``t`` coordinates (but for one pair in a
   million), so with the pairs ordered from rare to common they already meet
   under their first ``COORDINATES - t + 1``; the common rest is skipped.
3. Within a posting list, collisions over the whole signature are counted, and
   only links that join groups not yet joined are handed on: a list of n
   documents gives at most n - 1 links.
4. Groups found so far are confirmed on the full shingle sets, again handing on
   only links that join.

A long list or a large group is first compared with its least document, in as many tasks as it needs. Documents like that one are
joined, however many they are; only the others are compared further, in blocks.

Joins on documents, pairs or groups ask for a merge: these tables grow with the corpus, and what Spark takes for small enough to
broadcast, by the size of its compressed files, can be many times as large in the driver's memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.textbytes import LOWER, SpanHash, as_bytes, mix, segment_ids, text_chunks, word_spans
from tradelake.operators.linking import connected_components
from tradelake.sources.lake import ensure_checkpoint_dir, new_run_root

COORDINATES = 32
MISSED = 1e-6
TEXT_BITS = 12
CHUNK_BYTES = 400_000
LIST_BLOCK = 2_000
GROUP_BLOCK = 3_000_000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: float, coordinates: int = COORDINATES) -> int:
    """Coordinates in which a pair of that similarity agrees at least, but for one pair in a million."""
    missed = 0.0
    for t in range(coordinates + 1):
        missed += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if missed > MISSED:
            return max(1, t)
    return coordinates


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and their bounds.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    parts, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for at in range(0, len(column), 1 << TEXT_BITS):
        shingles, sizes = _some_shingle_sets(column.slice(at, 1 << TEXT_BITS), words)
        parts.append(shingles)
        bounds.append(bounds[-1][-1] + np.cumsum(sizes))
    return np.concatenate(parts), np.concatenate(bounds)


def _some_shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of at most ``2 ** TEXT_BITS`` texts, and their sizes."""
    data, starts = as_bytes(column)
    data = LOWER[data]
    begin, end, bounds = word_spans(data, starts)
    counts = np.diff(bounds)
    if not len(begin):
        return np.zeros(0, np.uint64), counts
    hashes = SpanHash(data)(begin, end)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        following = hashes[i:] * _FACTORS[i]
        shingles[: len(following)] += np.where(left[: len(following)] > i, following, np.uint64(0))
    whole = left >= words
    whole[bounds[:-1][counts > 0]] = True
    # One sort of text number and hash removes the repeats within each text.
    bits, rest = np.uint64(TEXT_BITS), np.uint64(64 - TEXT_BITS)
    keys = (segment_ids(bounds)[whole].astype(np.uint64) << rest) | (mix(shingles[whole]) >> bits)
    keys.sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return mix(keys << bits), np.bincount((keys >> rest).astype(np.int64), minlength=len(counts))


def _signatures(words: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text", CHUNK_BYTES):
            shingles, bounds = shingle_sets(chunk.column("text"), words)
            sizes = np.diff(bounds)
            full = sizes > 0
            heads = bounds[:-1][full]
            signature = np.zeros((len(sizes), COORDINATES), np.int32)
            digest = np.zeros((2, len(sizes)), np.uint64)
            if len(heads):
                for i in range(COORDINATES):
                    permuted = (shingles * _FACTORS[i]) ^ _FACTORS[i + 31]
                    least = np.minimum.reduceat(permuted * _FACTORS[63 - i] >> np.uint64(16), heads)
                    signature[full, i] = mix(least).astype(np.uint32).view(np.int32)
                digest[0, full] = np.add.reduceat(shingles, heads)
                digest[1, full] = np.add.reduceat(mix(shingles ^ _FACTORS[0]), heads)
            yield pa.record_batch({
                "doc_id": chunk.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array(digest[0].view(np.int64)), "set_b": pa.array(digest[1].view(np.int64)),
                "signature": pa.array(list(signature), pa.list_(pa.int32())),
            })

    return sign


class Joined:
    """Union-find over the rows of a block."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        """Join pairs and return those that joined two groups."""
        root, made = self.root, []
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            x, y = a, b
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                made.append((a, b))
        while (root[root] != root).any():
            root[:] = root[root]
        return made


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that end where a group ends, from record batches sorted by ``key``."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table.column(key).to_numpy()
        if not len(keys):
            continue
        others = np.flatnonzero(keys != keys[-1])
        last = int(others[-1]) + 1 if len(others) else 0
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last)
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def _links(rows: list[tuple[int, int]], ids: np.ndarray) -> pa.RecordBatch:
    pairs = np.array(rows, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch({"src": pa.array(ids[pairs[:, 0]], pa.int64()), "dst": pa.array(ids[pairs[:, 1]], pa.int64())})


def _colliding(matches: int) -> Callable:
    """Links within posting lists between documents whose signatures agree often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "list"):
            keys, ids = table.column("list").to_numpy(), table.column("doc_id").to_numpy()
            signature = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            joined, links = Joined(len(keys)), []
            known = np.flatnonzero(table.column("linked").to_numpy())
            joined.root[known] = known[np.searchsorted(keys[known], keys[known])]
            for lag in range(1, len(keys)):
                near = np.flatnonzero(keys[lag:] == keys[:-lag])
                if not len(near):
                    break
                near = near[joined.root[near] != joined.root[near + lag]]
                for part in np.array_split(near, max(1, len(near) // 20_000)):
                    hits = part[(signature[part] == signature[part + lag]).sum(axis=1) >= matches]
                    links += joined.join(hits, hits + lag)
            if links:
                yield _links(links, ids)

    return count


def _confirmed(words: int, similarity: float) -> Callable:
    """Links within groups between documents whose full shingle sets are similar enough."""
    percent = round(similarity * 100)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, ids = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            links: list[tuple[int, int]] = []
            for a, b in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                text = table.column("text").slice(a, b - a).combine_chunks()
                shingles, bounds = shingle_sets(text, words)
                _, number = np.unique(shingles, return_inverse=True)
                sizes = np.diff(bounds)
                # Walk through each set of linked documents; a document is compared with those not reached yet.
                rest, queue = np.arange(b - a), []
                marked = np.zeros(len(shingles) + 1, dtype=bool)
                while len(rest):
                    if not queue:
                        queue, rest = [rest[0]], rest[1:]
                    doc = queue.pop()
                    own = number[bounds[doc] : bounds[doc + 1]]
                    marked[own] = True
                    inner = np.append(0, np.cumsum(sizes[rest]))
                    at = np.repeat(bounds[rest] - inner[:-1], sizes[rest]) + np.arange(inner[-1])
                    shared = np.diff(np.append(0, np.cumsum(marked[number[at]]))[inner])
                    marked[own] = False
                    near = (shared > 0) & (100 * shared >= percent * (sizes[rest] + sizes[doc] - shared))
                    found, rest = rest[near], rest[~near]
                    links += [(a + doc, a + x) for x in found.tolist()]
                    queue += found.tolist()
            if links:
                yield _links(links, ids)

    return confirm


def _block_of(doc: str, blocks: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(doc), blocks).cast("int")


def _remaining(rows: DataFrame, group: list[str], size: str, block: int) -> DataFrame:
    """Send rows to the parts of their group in which every pair still to be compared meets.

    Rows that are ``linked`` to one document need no comparison with each other. The others meet in all pairs of their blocks,
    and each of these blocks meets each block of linked rows. So copies grow with the number of blocks that are not linked.
    """
    free = ~F.col("linked")
    blocks = lambda which: F.ceil(F.sum(F.when(which, F.col(size)).otherwise(0)) / block).cast("int")
    counts = rows.groupBy(*group).agg(blocks(free).alias("free"), blocks(F.col("linked")).alias("fixed")).where("free > 0")
    each = lambda count, part: F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), part)).otherwise(F.array())
    own_free, own_fixed = _block_of("doc_id", F.col("free")), _block_of("doc_id", F.greatest("fixed", F.lit(1)))
    among = each("free", lambda x: F.struct(F.least(x, own_free).alias("a"), F.greatest(x, own_free).alias("b"), F.lit(False).alias("mixed")))
    across = each("fixed", lambda x: F.struct(own_free.alias("a"), x.alias("b"), F.lit(True).alias("mixed")))
    fixed = each("free", lambda x: F.struct(x.alias("a"), own_fixed.alias("b"), F.lit(True).alias("mixed")))
    parts = F.when(free, F.concat(among, across)).otherwise(fixed)
    return rows.join(counts, group).withColumn("part", F.explode(parts)).withColumn("part", F.xxhash64("part")).drop("free", "fixed")


def _long_lists(postings: DataFrame, matches: int) -> tuple[DataFrame, DataFrame]:
    """Links to the least document of each long posting list, and the lists in which the rest is compared."""
    least = postings.groupBy("at", "value").agg(F.min_by("signature", "doc_id").alias("least"), F.min("doc_id").alias("dst"))
    equal = F.size(F.filter(F.zip_with("signature", "least", lambda a, b: a == b), lambda x: x))
    rows = postings.join(least, ["at", "value"]).withColumn("linked", equal >= matches).withColumn("one", F.lit(1)).drop("least")
    links = rows.where("linked and doc_id <> dst").select(F.col("doc_id").alias("src"), "dst")
    parts = _remaining(rows, ["at", "value"], "one", LIST_BLOCK)
    return links, parts.select(F.xxhash64("at", "value", "part").alias("list"), "doc_id", "signature", "linked")


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have at least the given Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id`` (the least id that links lead
    to, the document's own included) and ``kept`` (whether that is its own).
    Letters A-Z are lower-cased; words are separated by ASCII white space. A text
    of fewer than ``words`` words is one shingle; null texts and texts without
    words link with nothing. Ids must be unique and not null; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    matches = least_matches(similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    root = new_run_root(spark, "near-duplicates")
    path = f"{root}/signatures"
    texts.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    ).write.parquet(path)
    signed = spark.read.parquet(path)

    equal = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("leader"))
    leaders = signed.join(equal.select(F.col("leader").alias("doc_id")).hint("merge"), "doc_id", "left_semi")

    # Pairs that one document alone has can't collide; of the rest, the rarest come first.
    posted = leaders.select("doc_id", F.posexplode("signature").alias("at", "value"))
    common = posted.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    prefix = (
        posted.join(common.hint("merge"), ["at", "value"])
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "at", "value"))).alias("pairs"))
        .where(F.size("pairs") >= matches)
        .select("doc_id", F.slice("pairs", F.lit(1), F.size("pairs") - matches + 1).alias("pairs"))
    )
    prefix.select("doc_id", F.explode("pairs").alias("pair")).select("doc_id", "pair.*").write.parquet(f"{root}/postings")
    postings = spark.read.parquet(f"{root}/postings").join(leaders.select("doc_id", "signature").hint("merge"), "doc_id")
    linked, hot = _long_lists(postings.where(F.col("n") > LIST_BLOCK), matches)
    lists = postings.where(F.col("n") <= LIST_BLOCK).select(
        F.xxhash64("at", "value").alias("list"), "doc_id", "signature", F.lit(False).alias("linked")
    ).unionByName(hot)
    candidates = (
        lists.repartition("list").sortWithinPartitions("list")
        .mapInArrow(_colliding(matches), "src long, dst long").unionByName(linked).distinct()
    )
    groups = connected_components(candidates)

    sized = groups.join(signed.select(F.col("doc_id").alias("node"), "n_shingles").hint("merge"), "node")
    blocks = sized.groupBy("label").agg(F.ceil(F.sum("n_shingles") / GROUP_BLOCK).alias("blocks"))

    def confirm(members: DataFrame) -> DataFrame:
        return (
            texts.join(members.hint("merge"), "doc_id").select(F.xxhash64("label", "part").alias("block"), "doc_id", "text")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_confirmed(words, similarity), "src long, dst long").distinct()
        )

    # The least document of a large group is in all of its blocks.
    own = F.array(_block_of("node", F.col("blocks")))
    part = F.when(F.col("node") == F.col("label"), F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).otherwise(own)
    links = confirm(groups.join(blocks.hint("merge"), "label").select(F.col("node").alias("doc_id"), "label", F.explode(part).alias("part")))
    large = blocks.where("blocks > 1").checkpoint()
    if not large.isEmpty():
        links = links.checkpoint()
        reached = connected_components(links).select("node", F.col("label").alias("reached"))
        heads = reached.select(F.col("node").alias("label"), F.col("reached").alias("head"))
        rows = sized.join(large, "label").join(reached.hint("merge"), "node", "left").join(heads.hint("merge"), "label", "left")
        joined = (F.col("node") == F.col("label")) | F.coalesce(F.col("reached") == F.col("head"), F.lit(False))
        rows = rows.select(F.col("node").alias("doc_id"), "label", "n_shingles", joined.alias("linked"))
        links = links.unionByName(confirm(_remaining(rows, ["label"], "n_shingles", GROUP_BLOCK))).distinct()
    linked = connected_components(links)
    component = (
        equal.join(linked.hint("merge"), equal["leader"] == linked["node"], "left")
        .select("set_a", "set_b", "n_shingles", F.coalesce("label", "leader").alias("component_id"))
    )
    return (
        signed.join(component.hint("merge"), ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
