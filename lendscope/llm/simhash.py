"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within four bits are found exactly, without comparing all pairs.
Each fingerprint is cut into segments of 23, 23 and 18 bits. A perfect Golay
code covers the 23-bit words: decoding a segment and its one-bit neighbours
gives one or six codeword indices, and two segments that differ in at most two
bits always share one. If four differing bits spare a long segment, it is the key;
if they spare the short one, it joins an index of a long one. Otherwise each long
segment differs in one or two bits, and so does the short one, which leaves a third
of it to join the indices of both. Keys of 23 bits and more keep unrelated
fingerprints apart; rows that share a key are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import labelled_components, map_text, packed, stored, unpacked

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b110001110101
SEED = 42
LOW_23 = np.uint64((1 << 23) - 1)
#: Shingles counted at once, which bounds the memory for very long texts.
BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 if it has no words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = list(zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans[i:i + BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(spans), bitorder="little")
    return int(bits.view("<u8")[0])


LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@cache
def decoder() -> np.ndarray:
    """The index (0 to 4095) of the nearest codeword for each 23-bit word."""
    words = np.arange(1 << 23, dtype=np.uint32)

    def remainder(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        for bit in range(22, 10, -1):
            x ^= (x >> bit & 1) * np.uint32(GOLAY_POLYNOMIAL << (bit - 11))
        return x

    flips = np.concatenate([[0], 1 << np.arange(23)]).astype(np.uint32)
    errors = np.unique(flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :])
    correction = np.zeros(1 << 11, np.uint32)
    correction[remainder(errors)] = errors
    return ((words ^ correction[remainder(words)]) >> 11).astype(np.uint16)


def codeword_keys(segments: np.ndarray) -> np.ndarray:
    """Up to six codeword indices for each 23-bit segment, -1 where fewer.

    Segments that differ in at most two bits share an index.
    """
    flips = np.concatenate([[0], 1 << np.arange(23)]).astype(np.uint64)
    near = np.sort(decoder()[segments[:, None] ^ flips].astype(np.int64), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = 1 << 40
    near = np.sort(near, axis=1)[:, :6]
    near[near == 1 << 40] = -1
    return near


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row index, key) pairs; fingerprints within four bits share a key."""
    first, second, third = prints & LOW_23, prints >> np.uint64(23) & LOW_23, (prints >> np.uint64(46)).astype(np.int64)
    k1, k2 = codeword_keys(first), codeword_keys(second)
    both = np.where((k1[:, :, None] >= 0) & (k2[:, None, :] >= 0), k1[:, :, None] << 12 | k2[:, None, :], -1)
    both = both.reshape(len(prints), -1)
    parts = [
        *[np.where(both >= 0, i << 36 | (third >> 6 * i & 63)[:, None] << 24 | both, -1) for i in range(3)],
        np.where(k2 >= 0, 1 << 40 | third[:, None] << 12 | k2, -1),
        np.where(k1 >= 0, 2 << 40 | third[:, None] << 12 | k1, -1),
        (3 << 40 | second.astype(np.int64))[:, None],
        (4 << 40 | first.astype(np.int64))[:, None],
    ]
    keys = np.concatenate(parts, axis=1)
    rows, columns = np.nonzero(keys >= 0)
    return rows, keys[rows, columns]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within reach do.

    Searches breadth first and takes each fingerprint out once it is reached,
    so a large group of near copies costs about its length, not its square.
    """
    links, rest = [], prints
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached = rest[near]
                links += [(int(at), int(x)) for x in reached]
                frontier += list(reached)
                rest = rest[~near]
    return links


def _links_in_buckets(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
            found = [np.stack([prints[pairs], prints[pairs + 1]], axis=1)]
            for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                if more := spanning_links(prints[s:s + n], max_bits):
                    found.append(np.array(more, np.uint64))
            both = np.unique(np.concatenate(found).view(np.int64), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            held_keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(held_keys, held_keys[-1]))
            if whole:
                yield links(held_keys[:whole], held[:whole])
                held_keys, held = held_keys[whole:], held[whole:]
        if len(held):
            yield links(held_keys, held)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the distinct longs of column ``fp`` that connect
    all fingerprints differing in at most ``max_bits`` bits (4 at most)."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the codeword keys find pairs of up to 4 differing bits")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, keys = bucket_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "fp"])

    keyed = prints.mapInArrow(emit, "key long, fp long")
    return (keyed.repartition("key").sortWithinPartitions("key", "fp")
            .mapInArrow(_links_in_buckets(max_bits), "a long, b long").distinct())


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group near-duplicate documents: (doc_id, fingerprint,
    component_id, text_hash, root).

    One row per input row. A null or empty text has fingerprint zero and links
    like any other; rows with a null doc_id take part, and a group without any
    doc_id has a null component_id. ``text_hash`` tells apart rows that repeat
    a doc_id with another text; ``root`` is the same for all rows of a group and
    for no others. Other columns of ``docs`` are not read.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = lambda t: ((x := fingerprint(t, shingle_words)) - (x >> 63 << 64),)
    prints = stored(map_text(rows, signed, "fp long"), "simhash")
    nodes = stored(prints.groupBy(F.col("fp").alias("node")).agg(F.min("doc_id").alias("label")), "simhash-distinct")
    groups = labelled_components(nodes, fingerprint_links(nodes.select("node"), max_bits))
    return prints.join(groups, F.col("fp") == F.col("node")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash",
        "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one whole row of each group of near duplicates: the one with the
    smallest doc_id (of rows that repeat it, the one with the smallest text hash)."""
    groups = simhash_components(docs, shingle_words, max_bits)
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")).alias("first"))
    picks = first.select(F.col("first.doc_id").alias("_doc_id"), F.col("first.text_hash").alias("_text_hash")).distinct()
    chosen = packed(docs, "doc_id", "text").withColumn("_hash", F.xxhash64("text")).join(
        picks, (F.col("_hash") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return chosen.dropDuplicates(["_hash", "_doc_id"]).select(*unpacked(docs.columns, "doc_id", "text"))
