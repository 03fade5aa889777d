"""A trie of the turns that conversations begin with, and what sharing them saves.

Every distinct sequence of first turns is a node; its parent lacks the last turn.
Totals over subtrees come from a centroid decomposition of the forest of parent edges:
a component is split at the node that leaves no part above half of it, the total below
that node is added to all nodes on the path up to the component's top, and the parts
are split in turn. However deep or lopsided the trie, a node gets few such additions.

Subtrees that fit a task are decomposed there, many to a task. The few nodes above
them stand on paths of stored conversations, along which the subtrees' totals are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import stored, with_running_totals

#: Turns of a conversation that are ordered together; a longer one is ordered in parts.
BLOCK = 4096
#: Nodes of a subtree that one task decomposes.
MOST_NODES = 20_000


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): each conversation's turns from 0, those without
    a number first, equal numbers by role and text. Null roles and texts become empty."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0).alias("none"))
    part = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2 ** 62)))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return with_running_totals(rows, ["conv_id"], part, order, "none").select(
        "conv_id", F.col("rank").alias("position"), "role", "text")


def visited_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, above, bytes, rest): the nodes that each conversation
    passes, from the root down, with the node above, the bytes of the last text, and how
    many nodes the conversation still passes from there.

    A node is named by its depth and 128 bits that combine the hashes of its turns."""
    turn = number_turns(turns).select(
        "conv_id", (F.col("position") + 1).alias("depth"), F.octet_length("text").alias("bytes"),
        *[F.xxhash64(F.lit(salt), "position", "role", "text").alias(h) for salt, h in ((17, "h"), (71, "g"))],
        F.floor(F.col("position") / BLOCK).alias("part"))
    parts = turn.groupBy("conv_id", "part").agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"),
        *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}0") for h in "hg"])
    here = Window.partitionBy("conv_id", "part").orderBy("depth")
    path = turn.select("*", *[F.bit_xor(h).over(here).alias(f"{h}1") for h in "hg"]).join(
        parts, (F.col("conv_id") == F.col("_conv")) & (F.col("part") == F.col("_part")))

    def name(depth, h, g):
        return F.when(depth == 0, "0").otherwise(F.concat_ws(":", depth, F.hex(h), F.hex(g)))

    h, g = (F.col(f"{h}0").bitwiseXOR(F.col(f"{h}1")) for h in "hg")
    below = path.select(
        "conv_id", "depth", name(F.col("depth"), h, g).alias("node"),
        name(F.col("depth") - 1, h.bitwiseXOR(F.col("h")), g.bitwiseXOR(F.col("g"))).alias("above"), "bytes",
        (F.col("turns") - F.col("depth") + 1).alias("rest"))
    lengths = parts.select("_conv", "turns").distinct()
    root = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(
        lengths, F.col("conv_id") == F.col("_conv"), "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit("0").alias("node"), F.lit(None).cast("string").alias("above"),
        F.lit(0).alias("bytes"), (F.coalesce("turns", F.lit(0)) + 1).alias("rest"))
    return stored(below.union(root), "trie-visits")


def subtree_totals(parents: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """Totals of both values over each node's subtree, by centroid decomposition.
    ``parents`` has each node's parent (-1: none), which comes before the node."""
    children: list[list[int]] = [[] for _ in parents]
    size = [1] * len(parents)
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] >= 0:
            children[parents[node]].append(node)
            size[parents[node]] += size[node]
    totals = [[0, 0] for _ in parents]
    cut = [False] * len(parents)
    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = centre = tops.pop()
        half = size[top] / 2
        path = [top]
        while deeper := [c for c in children[centre] if size[c] >= half and not cut[c]]:
            centre = deeper[0]
            path.append(centre)
        first = second = 0
        below = [centre]
        while below:
            node = below.pop()
            first, second = first + values[node][0], second + values[node][1]
            below += [c for c in children[node] if not cut[c]]
        removed = size[centre]
        for node in path:
            totals[node][0] += first
            totals[node][1] += second
            size[node] -= removed
        tops += [c for c in children[centre] if not cut[c]]
        cut[centre] = True
        if centre != top:
            tops.append(top)
    return totals


def decompose(nodes: pd.DataFrame) -> pd.DataFrame:
    """``n_leaves`` and ``saved`` over the subtrees of whole components."""
    nodes = nodes.sort_values("depth", kind="stable")
    row = {node: i for i, node in enumerate(nodes["node"])}
    totals = subtree_totals([row.get(above, -1) for above in nodes["above"]], list(zip(nodes["n_leaves"], nodes["saved"])))
    return nodes.drop(columns="task").assign(n_leaves=[t[0] for t in totals], saved=[t[1] for t in totals])


def roll_up(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved`` summed over each node's subtree."""
    # At most this many nodes lie in a subtree: all that its conversations pass, copies included.
    upper = nodes.where(F.col("most") > MOST_NODES)
    upper_visits = stored(visits.select("conv_id", "depth", "node").join(upper.select("node"), "node"), "trie-upper")
    last_upper = upper_visits.groupBy("conv_id").agg((F.max("depth") + 1).alias("top_depth"))
    tops = visits.select("conv_id", "depth", F.col("node").alias("top")).join(last_upper, "conv_id", "left").where(
        F.col("depth") == F.coalesce("top_depth", F.lit(0))).select("conv_id", "top")
    tasks = max(1, -(-nodes.count() // MOST_NODES))
    lower = nodes.where(F.col("most") <= MOST_NODES).join(tops, "conv_id").select(
        *nodes.columns, F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("task"), (F.col("node") == F.col("top")).alias("is_top"))
    solved = stored(lower.groupBy("task").applyInPandas(decompose, lower.drop("task").schema), "trie-lower")
    # What each conversation adds to the upper nodes on its path: its own nodes there, and the subtree below.
    own = upper.select("conv_id", "depth", "n_leaves", "saved").union(
        solved.where("is_top").select("conv_id", F.col("depth") - 1, "n_leaves", "saved"))
    own = own.groupBy("conv_id", "depth").agg(F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("tokens"))
    path = upper_visits.join(own, ["conv_id", "depth"], "left").na.fill(0, ["leaves", "tokens"])
    part = -F.floor(F.col("depth") / BLOCK)
    for value in ("leaves", "tokens"):
        path = with_running_totals(path, ["conv_id"], part, [F.desc("depth")], value).withColumn(
            value, F.col(value) + F.col("start")).drop("start", "rank")
    sums = path.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("tokens").alias("tokens"))
    summed = upper.join(sums, "node").withColumns({"n_leaves": F.col("leaves"), "saved": F.col("tokens")})
    return solved.select(*nodes.columns).union(summed.select(*nodes.columns))


def prefix_trie(visits: DataFrame) -> DataFrame:
    """The trie's nodes, from the result of ``visited_nodes``: (node, conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens).

    ``conv_id`` is the smallest conversation that begins with the node's turns,
    ``n_convs`` how many do. Over the node's subtree, itself included, ``n_leaves``
    counts the nodes without children and ``saved_tokens`` adds up, for each node, the
    bytes of its last text times the conversations beyond the first. The root stands for
    all conversations, also those without turns; there is none if there are none.
    """
    counted = stored(visits.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("above").alias("above"), F.count(F.lit(1)).alias("n_convs"),
        F.min("bytes").alias("bytes"), F.sum("rest").alias("most")), "trie-nodes")
    children = counted.groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = counted.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = counted.join(children, "node", "left").join(parents, "above", "left").select(
        "node", "conv_id", "depth", "above", "parent_conv_id", "n_convs", "most",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.when(F.col("n_children") > 0, 0).otherwise(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    return roll_up(stored(nodes, "trie-nodes"), visits).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))


def ends_digests(visits: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the ids of all conversations that end at the
    node, ascending and joined by commas. The ids of any number pass one by one."""
    pieces = visits.where("rest = 1").groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, sha256()
        for batch in batches:
            told = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at == node:
                    running.update(b",")
                else:
                    told.append((node, running.hexdigest()))
                    node, running = at, sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in told], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.string()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return ordered.mapInArrow(digest, "node string, ends_sha256 string").where("node IS NOT NULL")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations in (conv_id, turn, role, text), as ``prefix_trie``
    gives it, with a digest of the conversations that end at each node.

    ``conversations`` (conv_id) can list more, without turns. Turns without a conv_id
    don't count, repeated rows do, and other columns are not read.
    """
    visits = visited_nodes(turns, turns if conversations is None else conversations)
    nothing = sha256().hexdigest()
    return prefix_trie(visits).join(ends_digests(visits), "node", "left").drop("node").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
