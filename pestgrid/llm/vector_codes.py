"""Compressed vectors: each is cut into parts, and a part becomes the number of its nearest codebook entry.

Codebooks are refined by Lloyd's rounds with two trees. The parts of a block of vectors are
halved into a tree of boxes, and so are a codebook's entries. Going down both trees, the
nearest and farthest distances of two boxes rule out most combinations. Where one entry is
left for a whole node, its parts are assigned together and the node's sum is added at once;
leaves with several entries left compare whole numbers. The result is that of comparing every
part with every entry, ties included.

Only codebooks and their sums reach the driver: ``ENTRIES`` rows for each part position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.session import fresh_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are compared as whole numbers of this fraction.
SCALE = 1024
#: Parts in a leaf of the tree, and components in a block of vectors.
LEAF = 256
BLOCK_VALUES = 1 << 20

BLOCK = "ids array<long>, labels binary, orders array<binary>, parts array<binary>"


def _borders(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin, and the end of the last."""
    return np.arange((1 << level) + 1) * n >> level


def _depth(n: int, leaf: int) -> int:
    """The first level whose nodes hold about ``leaf`` points or fewer, none of them empty."""
    return max(0, (n // (leaf + 1)).bit_length())


def halved(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the points in which every node of the tree is a run: nodes are halved along their widest side."""
    order = np.arange(len(points))
    for level in range(_depth(len(points), leaf)):
        border, rows = _borders(len(points), level), points[order]
        widest = (np.maximum.reduceat(rows, border[:-1]) - np.minimum.reduceat(rows, border[:-1])).argmax(axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(border))
        order = order[np.lexsort((rows[np.arange(len(rows)), widest[node]], node))]
    return order


def _levels(points: np.ndarray, leaf: int, combine: np.ufunc) -> list[np.ndarray]:
    """``combine`` over the points of every node, from the root to the leaves."""
    depth = _depth(len(points), leaf)
    levels = [combine.reduceat(points, _borders(len(points), depth)[:-1])]
    for _ in range(depth):
        levels.insert(0, combine(levels[0][::2], levels[0][1::2]))
    return levels


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point (ties to the lower number), and the sum and count of each entry's points.

    ``points`` are whole numbers in the order of :func:`halved`."""
    order = halved(entries, 1)
    low, high, total = (_levels(points, LEAF, f) for f in (np.minimum, np.maximum, np.add))
    low_e, high_e = (_levels(entries[order], 1, f) + [entries[order]] for f in (np.minimum, np.maximum))
    depth, last = len(low) - 1, len(low_e) - 1
    code = np.zeros(len(points), dtype=np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), dtype=np.int64)
    # Products are exact in doubles while they fit in 53 bits, and much faster there.
    reach = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    number = np.float64 if 4.0 * points.shape[1] * float(reach) ** 2 < 2**53 else np.int64
    squares = (entries * entries).sum(axis=1)
    level = level_e = 0
    node, entry = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    while len(node):
        above = low[level][node] - high_e[level_e][entry]
        below = low_e[level_e][entry] - high[level][node]
        near = (np.maximum(np.maximum(above, below), 0) ** 2).sum(axis=1)
        far = (np.minimum(above, below) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        width = np.diff(np.append(first, len(node)))
        kept = near <= np.repeat(np.minimum.reduceat(far, first), width)
        node, entry = node[kept], entry[kept]
        border = _borders(len(points), level)
        if level_e == last:
            alone = np.bincount(node)[node] == 1
            for k, e in zip(node[alone], order[entry[alone]], strict=True):
                code[border[k]:border[k + 1]] = e
                sums[e] += total[level][k]
                counts[e] += border[k + 1] - border[k]
            node, entry = node[~alone], entry[~alone]
        if level_e == last and level == depth:
            first = np.flatnonzero(np.diff(node, prepend=-1))
            for k, left in zip(node[first], np.split(order[entry], first[1:]), strict=bool(len(first))):
                left, rows = np.sort(left), points[border[k]:border[k + 1]]
                product = (rows.astype(number) @ entries[left].T.astype(number)).astype(np.int64)
                chosen = left[(squares[left] - 2 * product).argmin(axis=1)]
                code[border[k]:border[k + 1]] = chosen
                np.add.at(sums, chosen, rows)
                counts += np.bincount(chosen, minlength=len(entries))
            break
        if level < depth:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2)
            level += 1
        if level_e < last - 1:
            node, entry = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1])
            level_e += 1
        elif level_e < last:
            border = _borders(len(entries), level_e)
            node, entry = (np.concatenate([node, node[two := np.diff(border)[entry] == 2]]),
                           np.concatenate([border[entry], border[entry[two]] + 1]))
            level_e += 1
        by_node = np.argsort(node, kind="stable")
        node, entry = node[by_node], entry[by_node]
    return code, sums, counts


def _whole_numbers(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Components as whole numbers, a row for each vector."""
    if len(vectors) and (np.diff(vectors.offsets.to_numpy()) != dimension).any():
        raise ValueError(f"all vectors must have the length of the first, {dimension}")
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    # A squared distance must fit in 64 bits.
    if len(values) and 4.0 * dimension * np.abs(values).max() ** 2 >= 2**63:
        raise ValueError("vector components are too large to compare exactly")
    return values.astype(np.int64).reshape(-1, dimension)


def _usable(vector: str) -> Column:
    """Whether a vector is present and all of its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def _blocks(vectors: DataFrame, dimension: int) -> DataFrame:
    """Vectors (``id``, ``label``, ``vector``) in blocks, each part position in its own tree order."""
    width, rows = dimension // PARTS, max(1, BLOCK_VALUES // dimension)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                numbers = _whole_numbers(batch.column(2), dimension)
                cut = [numbers[:, p * width:(p + 1) * width] for p in range(PARTS)]
                orders = [halved(part, LEAF) for part in cut]
                labels = pa.BufferOutputStream()
                with pa.ipc.new_stream(labels, pa.schema([("label", batch.column(1).type)])) as out:
                    out.write_batch(pa.RecordBatch.from_arrays([batch.column(1)], ["label"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)], pa.list_(pa.int64())), pa.array([labels.getvalue().to_pybytes()]),
                     pa.array([[o.astype(np.int32).tobytes() for o in orders]]),
                     pa.array([[part[o].astype(np.int32).tobytes() for part, o in zip(cut, orders, strict=True)]])],
                    ["ids", "labels", "orders", "parts"])

    return vectors.mapInArrow(pack, BLOCK)


def _refined(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: every entry in use moves to the floor of its parts' mean."""
    width = codebooks[0].shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(c) for c in codebooks], [np.zeros(len(c), dtype=np.int64) for c in codebooks]
        for batch in batches:
            for parts in batch.column(0):
                for p, part in enumerate(parts):
                    points = np.frombuffer(part.as_buffer(), dtype=np.int32).reshape(-1, width).astype(np.int64)
                    _, s, n = nearest(points, codebooks[p])
                    sums[p] += s
                    counts[p] += n
        for p in range(PARTS):
            used = np.flatnonzero(counts[p])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), p)), pa.array(used), pa.array(counts[p][used]), pa.array(list(sums[p][used]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"])

    found = (blocks.select("parts").mapInArrow(assign, "part long, entry long, n long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")))
    new = [c.copy() for c in codebooks]
    for r in found.collect():
        new[r.part][r.entry] = np.array(r.sums) // r.n
    return new


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of the vectors and the codebooks they refer to.

    The codes have ``key``, ``label``, ``code`` (two hex digits for each part) and ``error``, the
    squared distance between the vector and its code, in whole numbers. Codebooks start with the
    vectors of the lowest keys (nulls last); with fewer than ``ENTRIES`` vectors they are shorter.
    Vectors that are null or hold null, NaN or infinite components are left out; repeated rows are
    coded each. An empty table gives no codes and no codebooks."""
    spark = vectors.sparkSession
    rows = vectors.where(_usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    result = f"{key} long, {label} {dict(rows.dtypes)['label']}, code string, error long"
    if not len(first):
        return spark.createDataFrame([], result), []
    dimension = len(first[0])
    if dimension == 0 or dimension % PARTS:
        raise ValueError(f"vectors of length {dimension} cannot be cut into {PARTS} equal parts")
    width = dimension // PARTS
    start = _whole_numbers(first, dimension)
    codebooks = [start[:, p * width:(p + 1) * width].copy() for p in range(PARTS)]
    path = fresh_dir(spark, "vector-blocks")
    _blocks(rows, dimension).write.parquet(path)
    blocks = spark.read.schema(BLOCK).parquet(path)
    for _ in range(ROUNDS):
        codebooks = _refined(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(ENTRIES)])
        for batch in batches:
            for ids, labels, orders, parts in zip(*batch.columns, strict=True):
                text, error = np.full(len(ids), ""), np.zeros(len(ids), dtype=np.int64)
                for p, (order, part) in enumerate(zip(orders, parts, strict=True)):
                    points = np.frombuffer(part.as_buffer(), dtype=np.int32).reshape(-1, width).astype(np.int64)
                    order = np.frombuffer(order.as_buffer(), dtype=np.int32)
                    code, _, _ = nearest(points, codebooks[p])
                    error[order] += ((points - codebooks[p][code]) ** 2).sum(axis=1)
                    own = np.empty_like(code)
                    own[order] = code
                    text = np.char.add(text, digits[own])
                label_rows = pa.ipc.open_stream(labels.as_buffer()).read_all().column(0).combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.values, label_rows, pa.array(text), pa.array(error)], [key, label, "code", "error"])

    return blocks.mapInArrow(encode, result), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every usable embedding, its error, and the error summed over its label.

    ``codebooks_sha256`` tells which codebooks the codes refer to."""
    codes, codebooks = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    numbers = ",".join(str(x) for c in codebooks for x in c.ravel().tolist())
    path = fresh_dir(spark, "vector-codes")
    codes.write.parquet(path)
    coded = spark.read.schema(codes.schema).parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))
