"""Short codes for vectors: each of a vector's parts is named by its nearest codebook entry.

Codebooks come from Lloyd's rounds over cover trees. Every block of vectors has one tree per
part position, built once. In a round, a tree's node is compared with the entries. If one is
nearer than every other by more than twice the node's radius, it is nearest to the whole
subtree (triangle inequality), whose sum is a difference of two cumulative sums; only other
nodes are opened. All components are integers, so sums and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from martflow.session import fresh_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors in one tree. The work to build a tree grows with its square.
BLOCK = 512

TREE = [("points", "<i8"), ("times", "<i4"), ("parents", "<i4"), ("sizes", "<i4"),
        ("reach", "<f8"), ("places", "<i4")]
BLOCKS = pa.schema([("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())),
                    ("trees", pa.list_(pa.struct([(name, pa.binary()) for name, _ in TREE])))])
BLOCKS_DDL = ("vec_ids array<long>, labels array<string>, "
              f"trees array<struct<{', '.join(f'{name}: binary' for name, _ in TREE)}>>")

Tree = dict[str, np.ndarray]


def _far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))


def cover_tree(vectors: np.ndarray) -> Tree:
    """A cover tree over the distinct rows of an integer matrix, in depth-first order.

    Centres are picked farthest first, so those farther than some distance from all earlier
    ones cover the rest within it. A centre hangs on the nearest one of a coarser level.
    ``parents`` and ``sizes`` are by node, ``reach`` is the distance to the farthest node
    below, ``times`` says how often a row occurs, and ``places`` gives each input row's node.
    """
    rows, where, times = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
    n, real = len(rows), rows - rows.mean(0)
    squares = (real ** 2).sum(1)
    gaps = np.sqrt(np.maximum(squares[:, None] + squares - 2 * real @ real.T, 0))
    order, spread, near = np.zeros(n, np.int64), np.full(n, np.inf), gaps[0].copy()
    near[0] = -1
    for k in range(1, n):
        order[k] = far = near.argmax()
        spread[k] = near[far]
        np.minimum(near, gaps[far], out=near)
        near[far] = -1
    level = np.floor(np.log2(np.maximum(spread, 1)))
    starts = [*np.flatnonzero(np.diff(level, prepend=np.nan)), n]
    levels = [slice(a, b) for a, b in zip(starts[1:], starts[2:])]
    parents, sizes = np.full(n, -1), np.ones(n, np.int64)
    for these in levels:
        parents[these] = gaps[np.ix_(order[these], order[:these.start])].argmin(1)
    for these in reversed(levels):
        np.add.at(sizes, parents[these], sizes[these])
    place, free = np.zeros(n, np.int64), np.ones(n, np.int64)
    for these in levels:
        nodes = these.start + np.argsort(parents[these], kind="stable")
        above, first, group = np.unique(parents[nodes], return_index=True, return_inverse=True)
        before = np.cumsum(sizes[nodes]) - sizes[nodes]
        place[nodes] = free[parents[nodes]] + before - before[first][group]
        free[nodes] = place[nodes] + 1
        free[above] += np.bincount(group, sizes[nodes]).astype(np.int64)
    reach, below, above = np.zeros(n), np.arange(1, n), parents[1:]
    while len(below):
        np.maximum.at(reach, above, _far(rows[order[below]], rows[order[above]]))
        below, above = below[above > 0], parents[above[above > 0]]
    by_place, rank = np.argsort(place), np.argsort(order)
    parents = np.where(parents < 0, -1, place[parents])
    return {"points": rows[order[by_place]], "times": times[order[by_place]],
            "parents": parents[by_place], "sizes": sizes[by_place], "reach": reach[by_place],
            "places": place[rank[where.reshape(-1)]]}


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every node, and each entry's count and sum over its vectors.

    Ties go to the entry with the lower index.
    """
    points, sizes, times = tree["points"], tree["sizes"], tree["times"]
    n = len(points)
    counts = np.concatenate([[0], np.cumsum(times, dtype=np.int64)])
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points * times[:, None], 0)])
    entry, met = np.zeros(n, np.int64), np.zeros(n, np.int64)
    count, total = np.zeros(len(entries), np.int64), np.zeros_like(entries)
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        gaps = ((points[nodes, None] - entries) ** 2).sum(2)
        entry[nodes], met[nodes] = best, _ = gaps.argmin(1), nodes
        two = np.sqrt(np.partition(gaps, 1)[:, :2]) if len(entries) > 1 else np.array([[0, np.inf]])
        # The margin is far above the rounding of the square roots.
        whole = (two[:, 1] - two[:, 0]) * (1 - 1e-9) > 2 * tree["reach"][nodes] + 1e-6 * (1 + two[:, 0])
        ends = np.where(whole, nodes + sizes[nodes], nodes + 1)
        np.add.at(count, best, counts[ends] - counts[nodes])
        np.add.at(total, best, sums[ends] - sums[nodes])
        opened = np.zeros(n + 1, bool)  # the last place stands for the root's missing parent
        opened[nodes[~whole]] = True
        nodes = np.flatnonzero(opened[tree["parents"]])
    # A node that was not compared follows the last compared one before it, the top of its subtree.
    return entry[np.maximum.accumulate(met)], count, total


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            block = batch.slice(start, BLOCK)
            vectors = whole_numbers(np.array(block["embedding"].to_pylist(), np.float64))
            trees = [cover_tree(part) for part in np.split(vectors, PARTS, axis=1)]
            yield pa.RecordBatch.from_pylist([{
                "vec_ids": block["vec_id"].to_pylist(), "labels": block["label"].to_pylist(),
                "trees": [{name: tree[name].astype(kind).tobytes() for name, kind in TREE}
                          for tree in trees]}], schema=BLOCKS)


def _read_tree(stored: dict[str, bytes]) -> Tree:
    tree = {name: np.frombuffer(stored[name], kind) for name, kind in TREE}
    return tree | {"points": tree["points"].reshape(len(tree["times"]), -1)}


def _sum_up(codebooks: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Per part and entry: the count, then the sum of each component.
    sums = np.zeros((PARTS, len(codebooks[0]), 1 + codebooks[0].shape[1]), np.int64)
    for batch in batches:
        for trees in batch["trees"].to_pylist():
            for part, stored in enumerate(trees):
                _, count, total = nearest_entries(_read_tree(stored), codebooks[part])
                sums[part] += np.column_stack([count, total])
    yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int64()), pa.array(sums.ravel())],
                                     ["cell", "total"])


CODED = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("code", pa.string()), ("error", pa.int64())])


def _encode(codebooks: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            codes, error = np.zeros((len(block["vec_ids"]), PARTS), np.uint8), 0
            for part, stored in enumerate(block["trees"]):
                tree = _read_tree(stored)
                entry, _, _ = nearest_entries(tree, codebooks[part])
                gaps = ((tree["points"] - codebooks[part][entry]) ** 2).sum(1)
                codes[:, part] = entry[tree["places"]]
                error = error + gaps[tree["places"]]
            yield pa.RecordBatch.from_pydict({
                "vec_id": block["vec_ids"], "label": block["labels"],
                "code": [row.tobytes().hex() for row in codes], "error": error}, schema=CODED)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64)


def learn_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Lloyd's rounds. Only each entry's count and sum reach the driver, once a round."""
    for _ in range(ROUNDS):
        summed = (blocks.select("trees").mapInArrow(partial(_sum_up, codebooks), "cell long, total long")
                  .groupBy("cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell"))
        sums = summed["total"].to_numpy().reshape(PARTS, len(codebooks[0]), -1)
        codebooks = [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), old)
                     for s, old in zip(sums, codebooks)]
    return codebooks


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id``, ``label``, ``code``, ``error``) of all usable vectors, and the codebooks'
    checksum ``codebooks_sha256``.

    A vector is left out if it is missing or has a missing, infinite or NaN component. All
    others have one length, a multiple of 8, and components below 100,000 in size. The first
    entries are the vectors with the smallest ids, missing ids last; with fewer than 16 vectors
    there are as many entries. Repeated rows are all coded. An empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "vector-codes")
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding")).where(
            "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    if not first:
        return usable.selectExpr("vec_id", "label", "'' as code", "0L as error", "'' as codebooks_sha256")
    usable.mapInArrow(_plant, BLOCKS_DDL).write.option("compression", "zstd").parquet(f"{folder}/trees")
    blocks = spark.read.parquet(f"{folder}/trees")
    start = whole_numbers(np.array([row.embedding for row in first]))
    codebooks = learn_codebooks(blocks, np.split(start, PARTS, axis=1))
    shown = ",".join(str(x) for codebook in codebooks for x in codebook.ravel().tolist())
    (blocks.mapInArrow(partial(_encode, codebooks), "vec_id long, label string, code string, error long")
     .write.parquet(f"{folder}/codes"))
    return spark.read.parquet(f"{folder}/codes").withColumn(
        "codebooks_sha256", F.lit(hashlib.sha256(shown.encode()).hexdigest()))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, each with its own error and that of all vectors with its label."""
    coded = encode_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
