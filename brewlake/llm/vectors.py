"""Near-duplicate vectors by cosine, compared as 8-bit tiles.

Every distinct vector has a home cell: the nearest of a few pivot vectors. By the
triangle inequality of angles, a vector can only be near members of a cell whose
pivot lies within the cell's radius plus the angle of the threshold, and it visits
just those cells. There, blocks of members meet their visitors in products of 8-bit
vectors. The rounding error of each vector is known, which bounds the error of every
product; only pairs that this leaves open are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.links import Forest
from brewlake.llm.words import mixed
from brewlake.operators.components import connected_components

#: Members of a cell that one task holds at once, and visitors it compares them with at once.
BLOCK_ROWS = 4096
VISITORS = 2048
#: Pivots, which every task holds. Larger cells are cut into more blocks.
MAX_PIVOTS = 1024
#: Room for the rounding of double-precision sums and angles.
SLACK = 1e-6


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``, whatever their other columns.

    Takes ``vec_id, embedding`` and returns one row per row: ``vec_id, n_links`` (other
    rows linked directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (true where that is its own). Null vectors, zero vectors and
    those with null or non-finite components link with nothing. A shorter vector counts as
    padded with zeros. Rows without an id are linked and counted, but name no component.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fit = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    texts = rows.where(fit).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = texts.withColumn("node", F.coalesce("first_id", F.xxhash64("embedding"))).checkpoint()
    size, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not size:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    pairs = vector_links(distinct, int(size), int(width), threshold).checkpoint()
    counts = pairs.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("near"))
    groups = _named(connected_components(pairs.where("b is not null")), distinct)
    named = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component.id")).alias("component_id"))
    open_rows = rows.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        rows.where(fit).join(named, "embedding").select("vec_id", F.col("n_links").cast("long").alias("n_links"), "component_id")
        .unionByName(open_rows)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def _named(groups: DataFrame, distinct: DataFrame) -> DataFrame:
    """Name each group by its smallest real id: ``node, component``, a struct whose ``id`` is null if no member has one.

    Only groups whose smallest node is no real id need another name.
    """
    own = distinct.select("node", "first_id")
    unnamed = groups.where("node = component").join(own.where("first_id is null"), "node").select("component")
    names = groups.join(unnamed, "component").join(own, "node").groupBy("component").agg(
        F.min("first_id").alias("name"), F.lit(True).alias("renamed"))
    return groups.join(names, "component", "left").select(
        "node", F.struct(F.when(F.col("renamed"), F.col("name")).otherwise(F.col("component")).alias("id")).alias("component"))


def vector_links(distinct: DataFrame, size: int, width: int, threshold: float) -> DataFrame:
    """Compare ``node, embedding, copies``: rows ``a, null, links`` add up to link counts, ``a, b`` keep groups connected."""
    number = min(MAX_PIVOTS, -(-size // BLOCK_ROWS) * 2)
    chosen = distinct.orderBy(F.xxhash64("node"), "node").limit(number).select("embedding").collect()
    pivots = _unit(_matrix([r.embedding for r in chosen], width))
    near = float(np.arccos(min(1.0, threshold))) + SLACK
    homes = distinct.select("node", "copies", "embedding").mapInArrow(
        lambda batches: _homes(batches, pivots), "node long, copies long, embedding array<double>, home int, angle double"
    ).checkpoint()
    cells = {r.home: (r.radius, -(-r.members // BLOCK_ROWS)) for r in
             homes.groupBy("home").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("members")).collect()}
    visits = homes.mapInArrow(
        lambda batches: _visits(batches, pivots, cells, near),
        "cell int, block int, visitor boolean, node long, copies long, embedding array<double>",
    )
    # As many tasks as blocks: the work is in the products, so few bytes are no reason to merge them.
    blocks = sum(n for _, n in cells.values())
    return visits.repartition(blocks, "cell", "block").sortWithinPartitions("cell", "block", "visitor").mapInArrow(
        lambda batches: _tiles(batches, width, threshold), "a long, b long, links long"
    )


def _matrix(rows: list[list[float]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _read(column: pa.Array, width: int) -> np.ndarray:
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _homes(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cosines = _unit(_read(batch.column("embedding"), pivots.shape[1])) @ pivots.T
            home = cosines.argmax(axis=1)
            angle = np.arccos(np.clip(cosines[np.arange(len(home)), home], -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32)), pa.array(angle)],
                                             names=[*batch.schema.names, "home", "angle"])


def _visits(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, cells: dict[int, tuple[float, int]],
            near: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        angles = np.arccos(np.clip(_unit(_read(batch.column("embedding"), pivots.shape[1])) @ pivots.T, -1, 1))
        home = batch.column("home").to_numpy()
        # Ids may come in steps, so blocks are dealt out by a hash.
        dealt = (mixed(batch.column("node").to_numpy().view(np.uint64)) >> np.uint64(1)).astype(np.int64)
        for cell, (radius, blocks) in cells.items():
            # Of two cells, the members of one visit the other; sums of even number let the higher cell visit.
            visits = (home == cell) | ((angles[:, cell] <= radius + near) & ((home > cell) == ((home + cell) % 2 == 0)))
            own = np.where(home == cell, dealt % blocks, blocks)
            for block in range(blocks):
                rows = np.flatnonzero(visits & (own >= block))
                if len(rows):
                    part = batch.select(["node", "copies", "embedding"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(rows), cell, np.int32)), pa.array(np.full(len(rows), block, np.int32)),
                        pa.array(own[rows] != block), *part.columns,
                    ], names=["cell", "block", "visitor", "node", "copies", "embedding"])


class _Side:
    """Vectors of one side of a tile: exact, and as 8-bit numbers with their scale and error."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.node, self.copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
        self.exact = _unit(_read(batch.column("embedding"), width))
        self.scale = np.abs(self.exact).max(axis=1) / 127
        small = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((self.exact - small * self.scale[:, None]) ** 2).sum(axis=1)) + SLACK
        # Sums of 8-bit products stay whole numbers in single precision up to 2**24, that is, 1,040 components.
        self.small = small.astype(np.float32 if width <= 1040 else np.float64)


def _pairs(own: _Side, other: _Side, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both sides with a cosine of at least ``threshold``."""
    product = own.small @ other.small.T
    product *= other.scale.astype(product.dtype)
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|.
    bound = own.error + (1 + own.error) * other.error.max()
    a, b = np.nonzero(product >= ((threshold - bound) / own.scale - SLACK).astype(product.dtype)[:, None])
    sure = product[a, b] >= (threshold + bound[a]) / own.scale[a] + SLACK
    for at in range(0, len(a), 1 << 18):
        part = slice(at, at + (1 << 18))
        unsure = np.flatnonzero(~sure[part]) + at
        sure[unsure] = np.einsum("ij,ij->i", own.exact[a[unsure]], other.exact[b[unsure]]) >= threshold
    return a[sure], b[sure]


def _tiles(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Each block's members come first and stay; visitors pass by in slices."""
    key, held, own = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "block", "visitor")])
        cuts = np.concatenate([[0], np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1, [batch.num_rows]])
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            cell, block, visitor = marks[:, start].tolist()
            if key != (cell, block):
                yield from _within(held, own, width, threshold)
                key, held, own = (cell, block), [], None
            if not visitor:
                held.append(batch.slice(start, end - start))
                continue
            if own is None and held:
                own = _Side(pa.Table.from_batches(held).combine_chunks().to_batches()[0], width)
                yield from _met(own, own, threshold)
            for at in range(start, end, VISITORS):
                if own is not None:
                    yield from _met(own, _Side(batch.slice(at, min(VISITORS, end - at)), width), threshold)
    yield from _within(held, own, width, threshold)


def _within(held: list[pa.RecordBatch], own: _Side | None, width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare members among themselves where no visitor came."""
    if held and own is None:
        own = _Side(pa.Table.from_batches(held).combine_chunks().to_batches()[0], width)
        yield from _met(own, own, threshold)


def _met(own: _Side, other: _Side, threshold: float) -> Iterator[pa.RecordBatch]:
    a, b = _pairs(own, other, threshold)
    if own is other:
        a, b = a[a != b], b[a != b]
    if not len(a):
        return
    links = np.bincount(a, other.copies[b], len(own.node))
    nodes = own.node
    forest = Forest(len(own.node) + len(other.node) * (own is not other))
    if own is not other:
        links = np.append(links, np.bincount(b, own.copies[a], len(other.node)))
        nodes = np.append(nodes, other.node)
        b = b + len(own.node)
    forest.link(a, b)
    x, y = forest.edges()
    some = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.append(nodes[some], nodes[x])),
        pa.array(np.append(np.zeros(len(some), np.int64), nodes[y]), mask=np.arange(len(some) + len(x)) < len(some)),
        pa.array(np.append(links[some], np.zeros(len(x))).astype(np.int64)),
    ], names=["a", "b", "links"])
