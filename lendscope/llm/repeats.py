"""Remove text that repeats earlier text, byte by byte, across all documents.

A suffix array over the whole collection would be far larger than the texts, so
only chosen suffixes are kept. Every string of MATCH bytes picks one position in
itself by its content, its anchor; equal strings pick the same one. Suffixes from
equal anchors meet in one task, with the text on both sides that their strings
cover. Most have the same text there: all but the first repeat it whole. The rest
are sorted as a suffix array, and a stack scan over their common prefixes gives the
tree of intervals with a longer and longer common string. Each interval is tested
for how far it extends to the left, which splits it where the text before differs.
That leaves maximal repeats, each with all its occurrences, of which the first stays.

A common phrase can be the anchor of any number of different surroundings. Such a
crowded anchor is taken apart into its strings of MATCH bytes, which spread over the
tasks and are settled one by one, in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored, utf8_values

#: Bytes of a repeated string, of the string that an anchor starts, and of a text handled at once.
MATCH, ANCHOR, BLOCK = 100, 24, 1 << 20
#: Texts copied so often are recognised as wholes; so many of the most copied ones.
OFTEN, MOST_COPIED = 32, 10_000
#: An anchor with more different surroundings than this is taken apart.
CROWDED = 1_000
#: A position packs 17 bits of the text's hash, 32 of the anchor's place, and twice 7:
#: how far before the anchor its first and last string start.
HASH_BITS, HASH_SHIFT, PLACE_SHIFT, FIRST_SHIFT = 17, 46, 14, 7
NO_ID = (1 << 63) - 1
#: Stands for the hash of covered text that is known to repeat earlier text.
REPEATED = -(1 << 63)
MULTIPLIER = 0x9E3779B97F4A7C15


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value; powers of the multiplier and of its inverse."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    n = BLOCK + MATCH + 1
    powers = np.full((2, n), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)
    return values, *np.cumprod(powers, axis=1, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of MATCH bytes in a text: a hash of the string
    from each anchor, a hash of all text that its strings cover, and its position
    (without the text's hash)."""
    values, powers, inverse = tables()
    found = []
    for start in range(0, len(text) - MATCH + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + MATCH - 1, len(text) - start), start)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:len(data)])])
        hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1])
        # The smallest hash in each string, of equal ones the leftmost.
        low = hashes & ~np.uint64(0xFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
        width, span = MATCH - ANCHOR + 1, 1
        while 2 * span <= width:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
        at = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        at = at[first]
        covered = mixed((sums[last + MATCH] - sums[first]) * inverse[first])
        covered = mixed(covered ^ ((at - first) << 7 | (at - last)).astype(np.uint64))
        found.append((hashes[at], covered, (at + start) << PLACE_SHIFT | (at - first) << FIRST_SHIFT | (at - last)))
    return tuple(map(np.concatenate, zip(*found)))


def covered_span(position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the text that an anchor's strings cover."""
    place = position >> PLACE_SHIFT & 0xFFFFFFFF
    return place - (position >> FIRST_SHIFT & 127), place - (position & 127) + MATCH


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held: list[tuple[np.ndarray, ...]] = []
        ids, hashes = batch.column("id").to_numpy(), batch.column("text_hash").to_numpy()
        texts = utf8_values(batch.column("text"))
        for i in np.lexsort((hashes, ids)).tolist():
            doc_id, text_hash, text = ids[i], hashes[i], texts[i]
            if len(text) >= MATCH:
                anchor, covered, position = anchors(text)
                held.append((anchor.view(np.int64), covered.view(np.int64), np.full(len(anchor), doc_id),
                             position | int(text_hash) << HASH_SHIFT))
        if held:
            anchor, covered, doc_id, position = map(np.concatenate, zip(*held))
            _, at, group = np.unique(anchor ^ covered, return_index=True, return_inverse=True)
            first = at[group]
            same = (anchor == anchor[first]) & (covered == covered[first])
            itself = (doc_id == doc_id[first]) & (position == position[first])
            # What this batch already shows to be repeated needs no comparing elsewhere.
            covered = np.where(same & ~itself, REPEATED, covered)
            kept = ~same | ~itself | (first == np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (anchor, covered, doc_id, position)],
                                             names=["anchor", "covered", "id", "position"])


def _compare_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (anchor, covered, id, position) in order: the rows that repeat an earlier
    one's covered text (``whole``), and of each anchor with several covered texts
    the first row of each."""
    def told(rows: np.ndarray, whole: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[i]) for i in (0, 2, 3)] + [pa.array(np.full(rows.shape[1], whole))],
                                          names=["anchor", "id", "position", "whole"])

    def several(firsts: np.ndarray) -> np.ndarray:
        same = firsts[0, 1:] == firsts[0, :-1]
        return np.append(same, False) | np.append(False, same)

    # The last row that starts a covered text, and whether it has been told.
    held, was_told = np.empty((4, 0), np.int64), False
    for batch in batches:
        new = np.stack([c.to_numpy() for c in batch.columns])
        known = new[1] == REPEATED
        yield told(new[:, known], True)
        if not known.all():
            rows = np.concatenate([held, new[:, ~known]], axis=1)
            same = np.cumprod(rows[:, 1:] == rows[:, :-1], axis=0).astype(bool)
            # A row given twice, as repeated input rows are, is no repeat of itself.
            repeated, twice = np.append(False, same[1]), np.append(False, same[3])
            yield told(rows[:, repeated & ~twice], True)
            firsts = rows[:, ~repeated]
            due = several(firsts)
            last_told = bool(due[-1]) or was_told and len(due) == 1
            due[0] &= not was_told
            yield told(firsts[:, due], False)
            held, was_told = firsts[:, -1:], last_told


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(strings: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """The tree of common prefixes of sorted strings, children first: (first,
    last, depth, depth of the parent) for all intervals of two or more."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(strings) + 1):
        depth, first = common_prefix(strings[i - 1], strings[i]) if i < len(strings) else -1, i - 1
        while stack and depth < stack[-1][0]:
            inner, first = stack.pop()
            yield first, i - 1, inner, max(depth, stack[-1][0] if stack else -1)
        if depth >= 0 and (not stack or depth > stack[-1][0]):
            stack.append((depth, first))


def maximal_repeats(members: list[tuple[tuple[int, int], bytes, bytes]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Groups of strings of MATCH bytes that stand at several anchors.

    ``members`` has the place of each anchor, the text from it on, and the text
    before it, backwards. Yields (nearest, furthest, places): the strings that
    start so many bytes before the anchors are equal at all these places.
    """
    members = sorted(members, key=lambda m: m[1])
    for first, last, right, outer_right in prefix_intervals([m[1] for m in members]):
        nearest, furthest = max(0, MATCH - right), min(MATCH - ANCHOR, MATCH - 1 - outer_right)
        if nearest > furthest:
            continue
        inside = sorted(members[first:last + 1], key=lambda m: m[2])
        for one, other, left, outer_left in prefix_intervals([m[2] for m in inside]):
            low, high = max(nearest, outer_left + 1), min(furthest, left)
            if low <= high:
                yield low, high, sorted(m[0] for m in inside[one:other + 1])


def take_apart(members: set[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """The strings of MATCH bytes in the covered texts (anchor, id, position, text).

    Each different string comes once, from its first place here, under a key of its
    own. Its other places are joined to stretches, without text: they repeat it."""
    seen: set[bytes] = set()
    for anchor, doc_id, position, text in sorted(members, key=lambda m: m[1:3]):
        furthest, nearest = position >> FIRST_SHIFT & 127, position & 127
        place = position >> PLACE_SHIFT << PLACE_SHIFT
        repeated: list[list[int]] = []
        for before in range(furthest, nearest - 1, -1):
            string = text[furthest - before:furthest - before + MATCH]
            if string not in seen:
                seen.add(string)
                key = xxhash.xxh3_64_intdigest(string) >> 1
                yield key, doc_id, place | before << FIRST_SHIFT | before, string, True
            elif repeated and repeated[-1][1] == before + 1:
                repeated[-1][1] = before
            else:
                repeated.append([before, before])
        for first, last in repeated:
            yield anchor, doc_id, place | first << FIRST_SHIFT | last, b"", True


def _cut_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The covered text of the anchors asked for, from each document; single strings
    of it for crowded anchors."""
    for batch in batches:
        found, crowded = [], set()
        for doc_id, asked, text in zip(batch.column("id").to_pylist(), batch.column("asked").to_pylist(),
                                       utf8_values(batch.column("text"))):
            starts, ends = covered_span(np.array([a["position"] for a in asked]))
            for a, s, e in zip(asked, starts.tolist(), ends.tolist()):
                if a["crowded"]:
                    crowded.add((a["anchor"], doc_id, a["position"], text[s:e]))
                else:
                    found.append((a["anchor"], doc_id, a["position"], text[s:e], False))
        found += take_apart(crowded)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                             names=["anchor", "id", "position", "covered", "single"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal repeats among the suffixes of each anchor, a row for each occurrence,
    and the places where single strings repeat an earlier one."""
    def found(anchor: int, members: dict) -> Iterator[tuple]:
        suffixes = []
        for (doc_id, position), text in members.items():
            before = position >> FIRST_SHIFT & 127
            suffixes.append(((doc_id, position), text[before:], text[:before][::-1]))
        for k, (nearest, furthest, places) in enumerate(maximal_repeats(suffixes)):
            for n, (doc_id, position) in enumerate(places):
                place = position >> PLACE_SHIFT & 0xFFFFFFFF
                yield (anchor ^ k, doc_id, position >> HASH_SHIFT, place - furthest, place - nearest + MATCH, n == 0)

    def told(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            *[pa.int64()] * 5, pa.bool_()))], names=["repeat", "id", "hash", "start", "end", "first"])

    current, members, rows = None, {}, []
    strings: dict[bytes, tuple[int, int]] = {}  # of the current key, usually one: their first places
    for batch in batches:
        for anchor, doc_id, position, text, single in zip(*[c.to_pylist() for c in batch.columns]):
            if (anchor, single) != current:
                rows += found(current[0], members) if members else ()
                current, members, strings = (anchor, single), {}, {}
            if not single:
                members[doc_id, position] = text
            elif not text or strings.setdefault(text, (doc_id, position)) != (doc_id, position):
                start, end = covered_span(position)
                rows.append((anchor, doc_id, position >> HASH_SHIFT, start, end, False))
        if rows:
            yield told(rows)
            rows = []
    if members and (rows := [*found(current[0], members)]):
        yield told(rows)


def find_repeats(docs: DataFrame) -> DataFrame:
    """All strings of MATCH bytes that stand in several places of (id, text_hash,
    text), joined to maximal ones: (repeat, id, hash, start, end, first) for each
    occurrence that the suffixes tell apart. ``first`` marks the one to keep; at
    crowded anchors only the others are listed."""
    rows = (docs.select("id", "text_hash", "text").mapInArrow(
        _emit_anchors, "anchor long, covered long, id long, position long")
        .repartition(F.when(F.col("covered") == REPEATED, F.xxhash64("id", "position")).otherwise(F.col("anchor")))
        .sortWithinPartitions("anchor", "covered", "id", "position"))
    compared = stored(rows.mapInArrow(_compare_covered, "anchor long, id long, position long, whole boolean"), "anchors")
    place = F.expr(f"shiftright(position, {PLACE_SHIFT}) & 4294967295")
    whole = compared.where("whole").select(
        F.col("anchor").alias("repeat"), "id", F.shiftright("position", HASH_SHIFT).alias("hash"),
        (place - F.expr(f"shiftright(position, {FIRST_SHIFT}) & 127")).alias("start"),
        (place - F.expr("position & 127") + MATCH).alias("end"), F.lit(False).alias("first"))
    partly = compared.where("NOT whole")
    crowds = stored(partly.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED)
                    .select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    asked = partly.join(crowds, "anchor", "left").groupBy("id", F.shiftright("position", HASH_SHIFT).alias("text_hash")).agg(
        F.collect_list(F.struct("anchor", "position", "crowded")).alias("asked"))
    suffixes = docs.join(asked, ["id", "text_hash"]).select("id", "asked", "text").mapInArrow(
        _cut_covered, "anchor long, id long, position long, covered binary, single boolean")
    settled = F.col("single") & (F.length("covered") == 0)
    partial = suffixes.repartition(F.when(settled, F.xxhash64("id", "position")).otherwise(F.col("anchor"))).sortWithinPartitions(
        "single", "anchor", "id", "position").mapInArrow(
        _find_repeats, "repeat long, id long, hash long, start long, end long, first boolean")
    return whole.union(partial)


def text_key(text: Column) -> Column:
    return F.xxhash64(text).bitwiseAND((1 << HASH_BITS) - 1)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept), one row per input row.

    ``kept`` holds the UTF-8 bytes left after removing every byte inside a string of
    MATCH bytes that also starts earlier: in a document with a smaller doc_id, or
    further ahead in the same one. It may end inside a character. ``n_spans`` counts
    the removed stretches. Null texts count as empty; documents without an id come
    last. Rows equal in id and text are one document, and rows that share an id but
    not the text are ordered by its hash. Other columns are not read.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("whole_hash", F.unhex(F.sha2("text", 256)))
    often = (rows.groupBy("whole_hash").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
             .where(F.col("n") >= OFTEN).orderBy(F.desc("n"), "whole_hash").limit(MOST_COPIED).drop("n"))
    rows = rows.join(F.broadcast(stored(often, "copied-texts")), "whole_hash", "left").select(
        "doc_id", "id", text_key(F.col("text")).alias("text_hash"),
        F.coalesce(F.col("first_id") < F.col("id"), F.lit(False)).alias("copy"), "text")
    spans = find_repeats(rows.where("NOT copy")).where("NOT first").groupBy("id", F.col("hash").alias("text_hash")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = rows.join(spans, ["id", "text_hash"], "left").select("doc_id", "copy", "spans", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = [remaining(text, copy, spans or ()) for copy, spans, text in zip(
                batch.column("copy").to_pylist(), batch.column("spans").to_pylist(), utf8_values(batch.column("text")))]
            columns = zip(*told) if told else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remaining(text: bytes, copy: bool, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """A text's length, how much of it is removed, in how many stretches, and the rest."""
    if copy and len(text) >= MATCH:
        return len(text), len(text), 1, b""
    kept, at, stretches = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not stretches:
            kept.append(text[at:start])
            stretches += 1
        at = max(at, end)
    kept.append(text[at:])
    left = b"".join(kept)
    return len(text), len(text) - len(left), stretches, left
