"""Exact nearest neighbours and near duplicates of embedding vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.near_duplicates import whole_groups
from tradelake.operators.linking import connected_components
from tradelake.sources.lake import ensure_checkpoint_dir, new_run_root

SEARCH_BLOCK = 8_192
SEGMENTS = (1, 4, 16, 32)
# Vectors compared one by one at a time: 64 MB for 64 components.
PAIRS = 1 << 16

LEAST_TREES = 3
MISSED = 0.05
LEAF = 1_000
SPILL = 0.2
SAMPLE = 50_000
PROBES = [x / 20 for x in range(6, 15)]


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


# Exact top-k search


def segment_profile(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that profiles bound inner products.

    The inner product of two segments of length n is at most
    n * (mean * mean + deviation * deviation), so that of two vectors is at
    most the inner product of their profiles; hence
    |q|² + |x|² - 2 * bound is a lower bound of their squared distance.
    """
    parts = np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1]))
    columns = []
    for part in parts:
        scale = math.sqrt(len(part))
        columns += [vectors[:, part].mean(axis=1) * scale, vectors[:, part].std(axis=1) * scale]
    return np.stack(columns, axis=1)


def _inner(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond 64 bits they stop at the largest such number."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if most < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(left).dot(whole(right).T)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def possible_pairs(levels: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Queries and vectors, by position, whose inner product may reach what the query needs at least.

    ``levels`` are profiles of queries and vectors, coarse to fine. Each level bounds only what the ones before left.
    """
    keep = np.ones((len(least), len(levels[0][1])), bool)
    for of_queries, of_vectors in levels:
        asked, rows = np.flatnonzero(keep.any(axis=1)), np.flatnonzero(keep.any(axis=0))
        bound = of_queries[asked] @ of_vectors[rows].T
        bound += 1e-9 * np.abs(bound) + 1e-6
        keep[np.ix_(asked, rows)] &= bound >= least[asked, None]
    return np.nonzero(keep)


def _pair_scores(queries: np.ndarray, vectors: np.ndarray, asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if 4 * len(asked) > len(queries) * len(vectors):  # one product of matrices is faster than many of vectors
        return _inner(queries, vectors)[asked, rows]
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most >= 2**53:
        return np.array([_inner(queries[[q]], vectors[[x]])[0, 0] for q, x in zip(asked, rows, strict=True)], np.int64)
    parts = [slice(i, i + PAIRS) for i in range(0, len(asked), PAIRS)]
    return np.concatenate([np.zeros(0), *[np.einsum("ij,ij->i", queries[asked[p]], vectors[rows[p]]) for p in parts]]).astype(np.int64)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's k best vectors, ties to the smaller id, its own id left out."""
    levels = [(segment_profile(queries, s), segment_profile(vectors, s)) for s in SEGMENTS]
    best = [np.zeros(0, np.int64)] * 3  # positions of queries in ascending order, vector ids, scores
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), 512):
        part = slice(at, at + 512)
        asked, rows = possible_pairs([(q, v[part]) for q, v in levels], least)
        other = ids[part][rows] != query_ids[asked]
        asked, rows = asked[other], rows[other]
        scores = _pair_scores(queries, vectors[part], asked, rows)
        better = scores >= least[asked]
        new = (asked[better], ids[part][rows[better]], scores[better])
        query, found, score = (np.concatenate(x) for x in zip(best, new, strict=True))
        order = np.lexsort((found, ~score, query))  # ~ turns the order around without overflow
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = [x[rank < k] for x in (query, found[order], score[order])]
        least[query[rank == k - 1]] = score[order][rank == k - 1]
    return query_ids[best[0]], best[1], best[2]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """Each query's k vectors of highest inner product: ``query_id, rank, vec_id, score``.

    Components are turned into ``floor(scale * x)`` first, so scores are exact
    whole numbers. A query is not compared with its own id; ties go to the
    smaller id. Vectors that are null, empty or hold null or non-finite
    components take no part, and vectors of different lengths are not
    compared. Ids must be unique, not null and not negative. Both inputs are cut into blocks, and
    every block of queries meets every block of vectors once.
    """

    def whole(df: DataFrame) -> DataFrame:
        vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        # The cast above would saturate at 64 bits: larger components stay as they are, being whole already.
        exact = F.transform(vector_col, lambda x: x.cast("double") * scale)
        vector = F.zip_with(vector, exact, lambda a, b: F.when(F.abs(b) < 2.0**52, a).otherwise(b))
        return df.where(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))

    def blocks(df: DataFrame) -> int:
        return max(1, math.ceil(df.count() / SEARCH_BLOCK))

    across, down = blocks(vectors), blocks(queries)

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = whole(vectors).select("*", part(across).alias("x"), every(down).alias("y"))
    right = whole(queries).select("*", part(down).alias("y"), every(across).alias("x"))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 3]
        if ours.num_rows and theirs.num_rows:
            size, wanted = (t.column("vector").combine_chunks().value_lengths().to_numpy() for t in (ours, theirs))
            for length in np.intersect1d(size, wanted):
                some, asked = ours.filter(pa.array(size == length)), theirs.filter(pa.array(wanted == length))
                found.append(best_matches(
                    asked.column("vec_id").to_numpy(), _matrix(asked.column("vector")),
                    some.column("vec_id").to_numpy(), _matrix(some.column("vector")), k,
                ))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    found = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


# Near duplicates


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares within range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def trees_for(splits: int, closeness: float) -> int:
    """Trees of so many splits in a row that together part at most ``MISSED`` of the pairs that are just close enough.

    A cut across the middle parts two vectors at angle a with probability a / pi.
    """
    together = (1 - math.acos(max(-1.0, min(1.0, closeness))) / math.pi) ** splits
    return LEAST_TREES if together >= 1 else max(LEAST_TREES, math.ceil(math.log(MISSED) / math.log1p(-together)))


def _projected(levels: int, trees: int) -> Callable:
    """Add each vector's positions along the random directions of all trees and levels."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = trees * levels
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            at = np.zeros((len(sizes), width), np.float32)
            for size in np.unique(sizes).tolist():
                own = sizes == size
                directions = np.random.default_rng(size).standard_normal((size, width))
                at[own] = _unit(_matrix(vectors.filter(pa.array(own)))) @ directions
            offsets = pa.array(np.arange(len(sizes) + 1) * width, pa.int32())
            yield batch.append_column("positions", pa.ListArray.from_arrays(offsets, pa.array(at.ravel())))

    return project


def _fit_tree(levels: int, closeness: float) -> Callable:
    """Split the sample of one group recursively, each node where its vectors lie thinnest near the middle.

    Nodes are numbered from 1 on; the sides of node n are 2n and 2n + 1.
    """

    def fit(table: pa.Table) -> pa.Table:
        root, tree, rows = (table.column(c)[0].as_py() for c in ("root", "tree", "rows"))
        positions = _matrix(table.column("positions"))[:, tree * levels : (tree + 1) * levels]
        share, found, todo = rows / len(positions), [], [(1, 0, np.arange(len(positions)))]
        while todo:
            node, level, own = todo.pop()
            if len(own) * share <= LEAF:
                continue
            at = np.sort(positions[own, level]) if level < levels else np.zeros(1)
            spread = at.std()
            if len(own) < 8 or spread**2 <= 1 - closeness:
                found.append((root, node, None, None, math.ceil(len(own) * share / LEAF)))
                continue
            probes = np.quantile(at, PROBES)
            widest = int(np.argmax(np.diff(probes)))
            cut, margin = float(probes[widest : widest + 2].mean()), float(spread * SPILL / levels)
            found.append((root, node, cut, margin, 1))
            at = positions[own, level]
            todo += [(2 * node, level + 1, own[at <= cut + margin]), (2 * node + 1, level + 1, own[at > cut - margin])]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        kinds = {"root": pa.int64(), "node": pa.int64(), "cut": pa.float64(), "margin": pa.float64(), "blocks": pa.int32()}
        return pa.table({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns, strict=True)})

    return fit


def random_forest_leaves(vectors: DataFrame, closeness: float) -> DataFrame:
    """Leaves ``(root, node, blocks, vec_id)`` of a forest of recursive random splits.

    ``vectors`` has ``group, vec_id, vector``; each group has trees of its own, more of them
    the deeper they are, since each level parts some close pairs (``trees_for``). A tree is fitted on
    at most about ``SAMPLE`` vectors of its group, and every vector then goes down every tree. Those
    next to a cut go to both sides; the deeper the trees, the narrower these margins, so
    that a tree's number of copies does not grow with the data. Leaves hold about ``LEAF``
    vectors. A node whose vectors are about as close as links are is not cut
    further, nor is one with too few sampled vectors: these are compared whole, in ``blocks``.
    """
    spark = vectors.sparkSession
    path = new_run_root(spark, "vector-forest")
    vectors.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    largest = groups.agg(F.max("rows")).first()[0] or 1
    splits = max(0, math.ceil(math.log2(largest / LEAF)))
    levels, count = splits + 2, trees_for(splits, closeness)
    kind = vectors.schema["vector"].dataType.simpleString()
    placed = f"group long, vec_id long, vector {kind}, positions array<float>"
    trees = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("tree")

    drawn = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 30)) / (1 << 30) * F.col("rows") < SAMPLE
    sample = vectors.join(groups.where(F.col("rows") > LEAF), "group").where(drawn).select("group", "vec_id", "vector")
    (
        sample.mapInArrow(_projected(levels, count), placed).join(groups, "group").select("group", "rows", "positions", trees)
        .select(F.xxhash64("group", "tree").alias("root"), "tree", "rows", "positions")
        .groupBy("root").applyInArrow(
            _fit_tree(levels, closeness), "root long, node long, cut double, margin double, blocks int"
        ).write.parquet(f"{path}/nodes")
    )
    nodes = spark.read.parquet(f"{path}/nodes")

    rows = vectors.select("group", "vec_id", "vector").mapInArrow(_projected(levels, count), placed).select(
        "group", "vec_id", "positions", trees
    ).select(
        F.xxhash64("group", "tree").alias("root"), F.lit(1).cast("long").alias("node"), "vec_id",
        F.slice("positions", F.col("tree") * levels + 1, F.lit(levels)).alias("positions"),
    )
    for level in range(levels):
        at = F.col("positions")[level]
        sides = F.when(F.col("cut").isNull(), F.array("node")).otherwise(F.array_compact(F.array(
            F.when(at <= F.col("cut") + F.col("margin"), F.col("node") * 2),
            F.when(at > F.col("cut") - F.col("margin"), F.col("node") * 2 + 1),
        )))
        rows = rows.join(nodes.select("root", "node", "cut", "margin"), ["root", "node"], "left").select(
            "root", F.explode(sides).alias("node"), "vec_id", "positions"
        )
    return rows.join(nodes.where("cut is null").select("root", "node", "blocks"), ["root", "node"], "left").select(
        "root", "node", F.coalesce("blocks", F.lit(1)).alias("blocks"), "vec_id"
    )


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same groups as the whole symmetric matrix does; fewer than it has rows."""
    left, queue, found = np.ones(len(linked), dtype=bool), [], []
    for start in range(len(linked)):
        if left[start]:
            left[start], queue = False, [start]
        while queue:
            row = queue.pop()
            reached = np.flatnonzero(linked[row] & left)
            left[reached] = False
            found += [(row, x) for x in reached.tolist()]
            queue += reached.tolist()
    return found


def _close_vectors(closeness: float) -> Callable:
    """Compare the vectors of each block: rows ``src, dst`` join groups, rows without ``dst`` count links of ``src``.

    Two vectors may meet in several leaves. Their link counts in the least of them only.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, ids = table.column("block").to_numpy(), table.column("vec_id").to_numpy()
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for a, b in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                rows = table.slice(a, b - a).combine_chunks()
                own, vectors = ids[a:b], _unit(_matrix(rows.column("vector")))
                linked = vectors @ vectors.T >= closeness
                np.fill_diagonal(linked, False)
                pairs = np.array(_spanning_links(linked), dtype=np.int64).reshape(-1, 2)
                if not len(pairs):
                    continue
                if rows.column("mixed")[0].as_py():
                    part = rows.column("part").to_numpy()
                    linked &= part[:, None] != part
                earlier = rows.column("earlier").combine_chunks()
                leaves, at = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
                member = np.zeros((len(own), len(leaves)), np.float32)
                member[np.repeat(np.arange(len(own)), earlier.value_lengths().to_numpy()), at] = 1
                linked &= member @ member.T == 0
                others = (linked @ rows.column("copies").to_numpy().astype(np.float64)).astype(np.int64)
                some = np.flatnonzero(others)
                yield pa.record_batch({
                    "src": pa.array(np.append(own[pairs[:, 0]], own[some])),
                    "dst": pa.array([*own[pairs[:, 1]].tolist(), *[None] * len(some)], pa.int64()),
                    "others": pa.array(np.append(np.zeros(len(pairs), np.int64), others[some])),
                })

    return compare


def near_vectors(
    vectors: DataFrame, closeness: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``closeness``.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (least id that links lead to, the own one included) and ``kept`` (whether
    that is its own). Vectors that are null, zero or hold null or non-finite
    components, and those without a label, link with nothing. Equal vectors are
    compared as one and counted as many. Ids must be unique and not null; other columns are ignored.

    Candidates come from a forest of random splits, so a link may be missed if
    every tree parts its two vectors; no pair below ``closeness`` is linked.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_run_root(spark, "near-vectors")
    vector = F.col(vector_col)
    longest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    able = F.when(F.col(label_col).isNotNull() & usable(vector), longest > 0).otherwise(False)
    # Two 64-bit digests stand for a vector wherever only equality matters.
    vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), able.alias("able"), F.xxhash64(label_col, F.size(vector)).alias("group"),
        F.xxhash64(vector).alias("digest_a"), F.xxhash64(F.lit(1), vector).alias("digest_b"),
    ).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    same = ["group", "digest_a", "digest_b"]
    keys.where("able").groupBy(*same).agg(
        F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("copies")
    ).write.parquet(f"{path}/equal")
    equal = spark.read.parquet(f"{path}/equal")
    leaders = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).join(
        equal.select(F.col("leader").alias("vec_id"), "group", "copies"), "vec_id"
    )
    # Each vector's own leaves, a few for each tree, go with it into every one of them.
    leaves = random_forest_leaves(leaders, closeness).groupBy("vec_id").agg(
        F.sort_array(F.collect_list(F.struct(F.xxhash64("root", "node").alias("leaf"), "blocks"))).alias("leaves")
    )
    blocks = F.col("at.blocks")
    part = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, part).alias("a"), F.greatest(x, part).alias("b")))
    found = (
        leaders.join(leaves, "vec_id").select("vec_id", "vector", "copies", "leaves", F.explode("leaves").alias("at"))
        .select(
            "vec_id", "vector", "copies", part.alias("part"), "at", F.explode(pairs).alias("pair"),
            F.filter("leaves.leaf", lambda x: x < F.col("at.leaf")).alias("earlier"),
        )
        .select(
            F.xxhash64("at.leaf", "pair").alias("block"), "vec_id", "vector", "copies", "part", "earlier",
            (F.col("pair.a") != F.col("pair.b")).alias("mixed"),
        )
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_close_vectors(closeness), "src long, dst long, others long").checkpoint()
    )
    links = found.where("dst is not null").select("src", "dst").distinct()
    others = found.where("dst is null").groupBy(F.col("src").alias("leader")).agg(F.sum("others").alias("others"))
    components = connected_components(links).select(F.col("node").alias("leader"), "label")
    facts = equal.join(others, "leader", "left").join(components, "leader", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("label", "leader").alias("component_id"),
    )
    linked = keys.where("able").join(facts, same).select("vec_id", "n_links", "component_id")
    alone = keys.where("not able").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
