"""Compress vectors to short codes: one codebook entry for each part of a vector.

Codebooks come from Lloyd's rounds. Vectors are kept in blocks, each with a cover tree for every part position. A tree
node whose points are all surely closest to one entry is assigned as a whole, and cumulative sums give what it adds to
that entry. Only ambiguous nodes are opened, down to single points that are compared exactly. As all numbers are
integers, results don't depend on how the vectors are split into blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from reelhouse.llm.batches import runs
from reelhouse.session import new_run_dir

SCALE = 256
LARGEST = 1 << 28  # larger components are held at this size, so that squared distances stay exact
BLOCK_VALUES = 1 << 20  # components in a block
LEAF_POINTS = 16
TREE_FIELDS = ["start", "stop", "centre", "first_child", "children"]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


@dataclass
class Forest:
    """Cover trees over the same part of many points each, one tree for every part position.

    ``points`` holds the parts in tree order, so that every node is a range of it, and ``order`` where each one
    stood before. The first nodes are the roots.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray


def grow(points: np.ndarray, trees: int) -> Forest:
    """Build the trees over ``points``, which holds as many points for each tree, one tree after the other.

    With each level the reach halves. A node that is wider than the reach is covered by children: its own centre first,
    then always the first point that no child has reached yet. Siblings thus stand further apart than the reach.
    """
    total, size = len(points), len(points) // trees
    order, at = np.arange(total), points.astype(np.float64)
    start = np.arange(trees) * size
    centre = start.copy()
    far = np.sqrt(((at - at[np.repeat(centre, size)]) ** 2).sum(axis=1))
    levels = [[start, start + size, centre, np.zeros(trees, np.int64), np.zeros(trees, np.int64), np.maximum.reduceat(far, start)]]
    first, count = 0, trees  # of the nodes that may still be split
    waiting = np.arange(trees)
    columns = [np.array(c) for c in levels[0]]
    reach = 2.0 ** np.ceil(np.log2(max(columns[5].max(), 1)))
    while len(waiting := waiting[(columns[5][waiting] > 0) & (columns[1][waiting] - columns[0][waiting] > LEAF_POINTS)]):
        reach /= 2
        wide = waiting[columns[5][waiting] > reach]
        if not len(wide):
            continue
        sizes = columns[1][wide] - columns[0][wide]
        places = np.repeat(columns[0][wide], sizes) + runs(sizes)
        owner = np.repeat(np.arange(len(wide)), sizes)
        own = at[order[places]]
        child, distance = np.empty(len(places), np.int64), np.empty(len(places))
        centres, parents, made = [], [], 0
        left, new, slot = np.arange(len(places)), columns[2][wide], owner
        while len(left):
            away = np.sqrt(((own[left] - at[new][slot]) ** 2).sum(axis=1))
            near = away <= reach
            child[left[near]], distance[left[near]] = made + slot[near], away[near]
            centres.append(new)
            parents.append(owner[left[np.flatnonzero(np.diff(slot, prepend=-1))]])
            made += len(new)
            left = left[~near]
            if len(left):
                begins = np.diff(owner[left], prepend=-1) != 0
                new, slot = order[places[left[begins]]], np.cumsum(begins) - 1
        parent = np.concatenate(parents)
        # Siblings stand together, in the order of their parents.
        ranked = np.argsort(parent, kind="stable")
        rank = np.empty(made, np.int64)
        rank[ranked] = np.arange(made)
        child = rank[child]
        sorted_ = np.argsort(child, kind="stable")
        order[places] = order[places][sorted_]
        counts = np.bincount(child, minlength=made)
        edges = np.cumsum(counts) - counts
        begin = places[edges]
        kids = np.bincount(parent, minlength=len(wide))
        nodes = len(columns[0])
        columns[3][wide], columns[4][wide] = nodes + np.cumsum(kids) - kids, kids
        added = [begin, begin + counts, np.concatenate(centres)[ranked], np.zeros(made, np.int64), np.zeros(made, np.int64),
                 np.maximum.reduceat(distance[sorted_], edges)]
        columns = [np.concatenate(c) for c in zip(columns, added, strict=True)]
        waiting = np.concatenate([waiting[columns[5][waiting] <= reach], np.arange(nodes, nodes + made)])
    place = np.empty(total, np.int64)
    place[order] = np.arange(total)
    columns[2] = place[columns[2]]
    return Forest(points[order], order, np.stack(columns[:5]), columns[5])


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry of its own codebook."""
    out = np.zeros(entries.shape[:2], np.int64)
    for d in range(points.shape[1]):
        out += (points[:, d, None] - entries[:, :, d]) ** 2
    return out


def assign(forest: Forest, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of points (start, stop) in tree order and the entry that is nearest to all of each range."""
    size = len(forest.points) // len(codebooks)
    start, stop, centre, first_child, children = forest.nodes
    found = []
    front = np.arange(len(codebooks))
    while len(front):
        opened = []
        for i in range(0, len(front), 1 << 13):
            part = front[i : i + (1 << 13)]
            away = squared(forest.points[centre[part]], codebooks[centre[part] // size])
            best = away.argmin(axis=1)
            nearest = np.sqrt(away[np.arange(len(part)), best])
            away[np.arange(len(part)), best] = np.iinfo(np.int64).max
            # Points may be nearer to the next entry by the radius, and farther from the best by as much. Ties stay ambiguous.
            sure = np.sqrt(away.min(axis=1)) - nearest > 2 * forest.radius[part] * (1 + 1e-9) + 1e-6
            sure |= forest.radius[part] == 0
            found.append((start[part[sure]], stop[part[sure]], best[sure]))
            opened.append(part[~sure])
        opened = np.concatenate(opened)
        leaves = opened[children[opened] == 0]
        sizes = stop[leaves] - start[leaves]
        points = np.repeat(start[leaves], sizes) + runs(sizes)
        for i in range(0, len(points), 1 << 13):
            part = points[i : i + (1 << 13)]
            found.append((part, part + 1, squared(forest.points[part], codebooks[part // size]).argmin(axis=1)))
        inner = opened[children[opened] > 0]
        front = np.repeat(first_child[inner], children[inner]) + runs(children[inner])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _pack_forest(forest: Forest) -> list[bytes]:
    return [forest.points.astype(np.int32).tobytes(), forest.order.astype(np.int32).tobytes(), forest.nodes.astype(np.int32).tobytes(), forest.radius.tobytes()]


def _forests(batch: pa.RecordBatch, parts: int) -> Iterator[Forest]:
    for points, order, nodes, radius in zip(*[batch.column(c).to_pylist() for c in ("points", "places", "nodes", "radius")], strict=True):
        order = np.frombuffer(order, np.int32).astype(np.int64)
        yield Forest(np.frombuffer(points, np.int32).reshape(len(order), -1).astype(np.int64), order,
                     np.frombuffer(nodes, np.int32).reshape(len(TREE_FIELDS), -1).astype(np.int64), np.frombuffer(radius, np.float64))


def plant_blocks(rows: DataFrame, parts: int, path: str) -> DataFrame:
    """Write the vectors of rows (row, vector) as blocks with their trees, and read these."""
    schema = StructType([StructField("rows", ArrayType(rows.schema["row"].dataType))] + [StructField(c, BinaryType()) for c in ("points", "places", "nodes", "radius")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, BLOCK_VALUES // max(1, len(batch.column("vector")[0]))) if batch.num_rows else 1
            for i in range(0, batch.num_rows, step):
                block = batch.slice(i, step)
                n = block.num_rows
                vectors = whole(block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, parts, -1))
                packed = _pack_forest(grow(vectors.transpose(1, 0, 2).reshape(n * parts, -1), parts))
                kept = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), block.column("row"))
                yield pa.RecordBatch.from_arrays([kept, *[pa.array([p], pa.binary()) for p in packed]], names=schema.names)

    rows.mapInArrow(build, schema).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def lloyd_round(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one more round. Entries that are nearest to nothing stay.

    Every task sends one sum for each entry, so what reaches the driver has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for forest in _forests(batch, parts):
                start, stop, entry = assign(forest, codebooks)
                before = np.zeros((len(forest.points) + 1, width + 1), np.int64)
                np.cumsum(forest.points, axis=0, out=before[1:, :width])
                before[:, width] = np.arange(len(before))
                np.add.at(sums, start // (len(forest.points) // parts) * entries + entry, before[stop] - before[start])
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))), pa.array(sums[used].ravel())],
                                         names=["entry", "place", "total"])

    totals = (blocks.select("points", "places", "nodes", "radius").mapInArrow(add_up, "entry long, place long, total long")
                    .groupBy("entry").pivot("place", list(range(width + 1))).agg(F.sum("total")).collect())
    new = codebooks.reshape(parts * entries, width).copy()
    for entry, *total, n in totals:
        new[entry] = np.array(total, np.int64) // n
    return new.reshape(codebooks.shape)


def encode_blocks(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Every row of the blocks with its ``code`` and ``error``."""
    parts = len(codebooks)
    row = blocks.schema["rows"].dataType.elementType
    schema = StructType([StructField("row", row), StructField("code", StringType()), StructField("error", LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, forest in enumerate(_forests(batch, parts)):
                start, stop, entry = assign(forest, codebooks)
                sizes = stop - start
                chosen = np.empty(len(forest.points), np.int64)
                chosen[np.repeat(start, sizes) + runs(sizes)] = np.repeat(entry, sizes)
                n = len(chosen) // parts
                away = ((forest.points - codebooks[np.arange(len(chosen)) // n, chosen]) ** 2).sum(axis=1)
                codes, errors = np.empty(len(chosen), np.uint8), np.empty(len(chosen), np.int64)
                codes[forest.order], errors[forest.order] = chosen, away
                text = codes.reshape(parts, n).T.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows").slice(i, 1).flatten(), pa.array([text[j : j + 2 * parts] for j in range(0, len(text), 2 * parts)], pa.string()),
                     pa.array(errors.reshape(parts, n).sum(axis=0))], names=schema.names)

    return blocks.mapInArrow(encode, schema)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code every vector by the nearest entry of a codebook for each of its ``parts``.

    Components become floor(256 * x). The codebooks start as the vectors with the ``entries`` smallest ids (null ids come
    last; ties by the vectors) and take ``rounds`` rounds. Of equally near entries the first counts. Returns ``id_col``,
    ``label_col``, ``code`` (two hex digits a part), ``error`` (squared distance), ``label_error`` (summed over
    all vectors of the label, nulls together) and ``codebooks_sha256``. Rows whose vector is null, empty, has a null or
    non-finite component, or is not as long as that of the smallest id are left out. Repeated rows count one by one.
    Components beyond 2**20 count as 2**20.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits a part, so there may be 1 to 256 entries")
    spark = vectors.sparkSession
    rows = vectors.select(F.struct(F.col(id_col).alias("id"), F.col(label_col).alias("label")).alias("row"), F.col(vector_col).alias("vector"))
    rows = rows.where(usable(F.col("vector"))).withColumn("vector", F.col("vector").cast("array<double>"))
    by_id = [F.col("row.id").asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*by_id).limit(1).collect()
    width = len(first[0]["vector"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == width)
    start = whole(np.array([r["vector"] for r in rows.orderBy(*by_id).limit(entries).collect()], float).reshape(-1, parts, width // parts))
    codebooks = start.transpose(1, 0, 2)
    path = new_run_dir(spark, "vector_codes")
    blocks = plant_blocks(rows, parts, f"{path}/blocks")
    for _ in range(rounds if first else 0):
        codebooks = lloyd_round(blocks, codebooks)
    encode_blocks(blocks, codebooks).select("row.*", "code", "error").write.parquet(f"{path}/codes")
    coded = spark.read.parquet(f"{path}/codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
