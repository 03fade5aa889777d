"""All pairs of embeddings above a cosine threshold, by a dual walk of a cover tree.

Unit vectors with a high cosine are close, so a tree of nested balls with halving
radii can rule out pairs of whole nodes: if two centres are further apart than both
covering radii and the threshold distance, no member pair is close enough. The tree
is laid over a bounded sample; all vectors are then placed in it and the covering
radii measured over all of them, so nothing is missed. Node pairs that remain are
compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import labelled_components, stored

#: Vectors that the tree is laid over, and how many of them a node needs at least.
SAMPLE, LEAST_MEMBERS = 4000, 16
#: The root's radius holds all unit vectors; below this one nodes are not divided.
ROOT_RADIUS, LEAST_RADIUS = 2.0, 0.2
#: Vectors on each side of a comparison.
BLOCK = 4096


@dataclass
class Node:
    """A ball of the tree. ``cell`` numbers the vectors that no child covers."""

    centre: np.ndarray
    radius: float
    cell: int
    children: list[Node] = field(default_factory=list)
    #: Largest distance from the centre, to the cell's own vectors and to all below.
    own: float = -1.0
    covering: float = -1.0


def distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((x - centre) ** 2).sum(axis=1), 0))


def build(points: np.ndarray) -> list[Node]:
    """The tree's nodes, root first. Each level halves the radius; a ball with
    few points of the sample is left to its parent."""
    nodes: list[Node] = []

    def grow(members: np.ndarray, centre: np.ndarray, radius: float) -> Node:
        node = Node(centre, radius, len(nodes))
        nodes.append(node)
        rest = members
        while radius / 2 >= LEAST_RADIUS and len(rest) >= LEAST_MEMBERS:
            near = distances(rest, rest[0]) <= radius / 2
            if near.sum() >= LEAST_MEMBERS:
                node.children.append(grow(rest[near], rest[0], radius / 2))
            else:
                near[1:] = False
            rest = rest[~near]
        return node

    grow(points, np.zeros(points.shape[1]), ROOT_RADIUS)
    return nodes


def place(x: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector and its distance from the cell's centre."""
    cells, far = np.zeros(len(x), np.int32), distances(x, nodes[0].centre)

    def descend(node: Node, rows: np.ndarray) -> None:
        for child in node.children:
            d = distances(x[rows], child.centre)
            inside = d <= child.radius
            cells[rows[inside]], far[rows[inside]] = child.cell, d[inside]
            descend(child, rows[inside])
            rows = rows[~inside]

    descend(nodes[0], np.arange(len(x)))
    return cells, far


def close_cells(nodes: list[Node], reach: float) -> list[tuple[int, int]]:
    """Pairs of cells (a <= b) that can hold vectors within ``reach``."""
    for node in reversed(nodes):  # children before parents
        node.covering = max([node.own, *(
            c.covering + float(np.linalg.norm(node.centre - c.centre)) for c in node.children if c.covering >= 0)])
    found = set()

    def apart(a: Node, b: Node, ra: float, rb: float) -> bool:
        return min(ra, rb) < 0 or float(np.linalg.norm(a.centre - b.centre)) > ra + rb + reach + 1e-9

    def cell_and_node(a: Node, b: Node) -> None:
        if not apart(a, b, a.own, b.covering):
            if not apart(a, b, a.own, b.own):
                found.add((min(a.cell, b.cell), max(a.cell, b.cell)))
            for child in b.children:
                cell_and_node(a, child)

    def walk(a: Node, b: Node) -> None:
        if apart(a, b, a.covering, b.covering):
            return
        cell_and_node(a, b)
        for i, child in enumerate(a.children):
            for other in a.children[i:] if a is b else [b]:
                walk(child, other)

    walk(nodes[0], nodes[0])
    return sorted(found)


def block_links(left: pd.DataFrame, right: pd.DataFrame | None, least_cosine: float) -> pd.DataFrame:
    """Compare two blocks, or one with itself: rows (a, a, links) give how many
    vectors link with a, rows (a, b, 0) links that connect what all links do."""
    other = left if right is None else right
    x, y = np.stack(left["unit"]), np.stack(other["unit"])
    linked = np.empty((len(x), len(y)), bool)
    for i in range(0, len(x), 512):
        linked[i:i + 512] = x[i:i + 512] @ y.T >= least_cosine
    if right is None:
        np.fill_diagonal(linked, False)
    a, b = left["node"].to_numpy(), other["node"].to_numpy()
    sums = [(a, linked @ other["n"].to_numpy(np.float64))]
    if right is not None:
        sums.append((b, left["n"].to_numpy(np.float64) @ linked))
    rows = [np.stack([ids[s > 0], ids[s > 0], s[s > 0].astype(np.int64)], axis=1) for ids, s in sums]
    if edges := spanning_edges(linked, right is None):
        i, j = np.array(edges).T
        rows.append(np.stack([a[i], b[j], np.zeros(len(i), np.int64)], axis=1))
    return pd.DataFrame(np.concatenate(rows), columns=["a", "b", "links"])


def spanning_edges(linked: np.ndarray, same: bool) -> list[tuple[int, int]]:
    """Links (row, column) that connect the same rows and columns as all do.
    ``same``: row i and column i are one vector."""
    edges = []
    todo_rows, todo_columns = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(todo_rows).tolist():
        if not todo_rows[start]:
            continue
        todo_rows[start] = False
        if same:
            todo_columns[start] = False
        frontier = [(start, True)]
        while frontier:
            at, is_row = frontier.pop()
            todo = todo_columns if is_row else todo_rows
            reached = np.flatnonzero((linked[at] if is_row else linked[:, at]) & todo).tolist()
            todo[reached] = False
            if same:
                todo_rows[reached] = False
            edges += [(at, r) if is_row else (r, at) for r in reached]
            frontier += [(r, same or not is_row) for r in reached]
    return edges


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """The links (a, b, links) between distinct vectors of (node, n, unit), as
    ``block_links`` gives them. ``unit`` has length one; ``n`` counts its copies.

    The tree holds the vectors with the most common number of components. Those with
    another number form a cell of their own, as they can link with each other only."""
    components = F.size("unit")
    common = vectors.groupBy(components.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not common:
        return vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    width = common[0]
    sample = vectors.where(components == width).orderBy("node").limit(SAMPLE).select("unit").collect()
    nodes = build(np.array([r[0] for r in sample]))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                widths = batch.column("unit").value_lengths().to_numpy()
                cells, far, in_tree = -widths, np.zeros(len(widths)), widths == width
                units = batch.column("unit").filter(pa.array(in_tree)).flatten().to_numpy().reshape(-1, width)
                cells[in_tree], far[in_tree] = place(units, nodes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(far)],
                                                 names=["node", "n", "unit", "cell", "far"])

    rows = stored(vectors.select("node", "n", "unit").mapInArrow(
        placed, "node long, n long, unit array<double>, cell int, far double"), "vector-cells")
    blocks = {}
    for cell, far, size in rows.groupBy("cell").agg(F.max("far"), F.count(F.lit(1))).collect():
        blocks[cell] = -(-size // BLOCK)
        if cell >= 0:
            nodes[cell].own = far
    close = close_cells(nodes, float(np.sqrt(2 - 2 * least_cosine))) + [(cell, cell) for cell in blocks if cell < 0]
    pairs = [(a, b, blocks[a], blocks[b]) for a, b in close]
    tasks = vectors.sparkSession.createDataFrame(pairs, "a int, b int, blocks_a int, blocks_b int").select(
        "a", "b", "blocks_b", F.explode(F.expr("sequence(0, blocks_a - 1)")).alias("i")).select(
        "a", "b", "i", F.explode(F.expr("sequence(IF(a = b, i, 0), blocks_b - 1)")).alias("j"))
    sides = tasks.select("*", F.explode(F.expr(
        "IF(a = b AND i = j, array(struct(a AS cell, i AS block, 0 AS side)), "
        "array(struct(a AS cell, i AS block, 0 AS side), struct(b AS cell, j AS block, 1 AS side)))")).alias("s"))
    sides = sides.select("a", "b", "i", "j", "s.*")
    sizes = vectors.sparkSession.createDataFrame([*blocks.items()], "cell int, blocks int")
    members = rows.join(F.broadcast(sizes), "cell").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).drop("far", "blocks")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block.side == 0], block[block.side == 1]
        if not len(left) or not len(right) and block["pair"].iloc[0]:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        return block_links(left, right if len(right) else None, least_cosine)

    paired = members.join(sides, ["cell", "block"]).select(
        "a", "b", "i", "j", "side", "node", "n", "unit", F.expr("a <> b OR i <> j").alias("pair"))
    return paired.groupBy("a", "b", "i", "j").applyInPandas(compare, "a long, b long, links long")


def link_embeddings(embeddings: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per input row.

    ``n_links`` counts the other rows with a cosine of ``least_cosine`` or more;
    ``component_id`` is the smallest vec_id reachable through such links and
    ``kept`` marks the row that has it. Vectors that are null or zero or hold null or
    non-finite components link with nothing, and others only with vectors of as many
    components. Copies of a vector are compared once. Other columns are not read.
    """
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = (squares > 0) & (squares < float("inf"))
    rows = stored(rows.select("vec_id", "v", F.when(usable, F.xxhash64("v")).alias("node")), "vectors")
    distinct = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("vec_id").alias("label"), F.count(F.lit(1)).alias("n"), F.min("v").alias("v"))
    distinct = stored(distinct.select("node", "label", "n", F.transform(
        "v", lambda x: x / F.sqrt(squares)).alias("unit")), "vectors-distinct")
    links = stored(similar_vectors(distinct, least_cosine), "vector-links")
    groups = labelled_components(distinct.select("node", "label"), links.where("a <> b").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    told = (groups.join(distinct.select("node", "n"), "node").join(counts, F.col("node") == F.col("_a"), "left")
            .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    return rows.drop("v").join(told, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
