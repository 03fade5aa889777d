"""Find benchmark passages in documents by winnowed word fingerprints.

A passage is a window of consecutive words of a benchmark item. Both sides keep
the smallest hash of the word groups in each window, so every shared window
selects the same fingerprint in the item and in the document. Where fingerprints of
both meet, the match is extended word by word to both sides; it counts if it is at
least as long as a window.

Documents never move between tasks. The benchmark is sent to them in slices of
bounded size; a larger benchmark means more passes, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import map_text, stored

#: Lower-cases A-Z and turns all but 0-9, a-z and non-ASCII bytes into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WINDOW_WORDS = 13
#: Words hashed together; the smallest of the hashes in a window stands for it.
GROUP_WORDS = 5
#: Words of benchmark text sent to the tasks at once, under 100 MB.
SLICE_WORDS = 2_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def run_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` word ids."""
    total = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        total = (total ^ ids[i:i + len(total)].astype(np.uint64)) * MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


def winnow(ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word groups, and for each window where its smallest one starts."""
    group = min(GROUP_WORDS, window)
    hashes = run_hashes(ids, group)
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, window - group + 1).argmin(axis=1)
    return hashes, smallest + np.arange(len(smallest))


def equal_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays have in common from the start."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


class FingerprintIndex:
    """The fingerprints of some benchmark items and where they stand, to be found in documents."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window_words: int):
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = [item_id for item_id, _ in items]
        self.ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for _, ws in items for w in ws])
        sizes = np.array([len(ws) for _, ws in items])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        #: For each window length: the fingerprints in order, and their places.
        self.fingerprints: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.minimum(sizes, window_words)
        for n in np.unique(lengths).tolist():
            windows = np.concatenate([np.arange(s, s + size - n + 1)
                                      for s, size in zip(self.starts[lengths == n], sizes[lengths == n])])
            hashes, selected = winnow(self.ids, n)
            at = np.unique(selected[windows])
            order = np.argsort(hashes[at], kind="stable")
            self.fingerprints[n] = hashes[at][order], at[order]

    def find(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """The positions of words inside a window, and the ids of the items with such windows."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        # Only an unbroken run of benchmark words can hold a window.
        edges = np.flatnonzero(np.diff(ids >= 0, prepend=False, append=False))
        for n, (known, places) in self.fingerprints.items():
            for s, e in edges.reshape(-1, 2)[np.diff(edges)[::2] >= n].tolist():
                run = ids[s:e]
                hashes, selected = winnow(run, n)
                at = np.unique(selected)
                first, last = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
                matched: dict[int, int] = {}  # by how far item and document are apart: where the last match ended
                for k in np.flatnonzero(first < last).tolist():
                    i = int(at[k])
                    for j in places[first[k]:last[k]].tolist():
                        if matched.get(j - i, -1) <= i:
                            item = int(np.searchsorted(self.starts, j, "right")) - 1
                            before = equal_start(run[:i][::-1], self.ids[self.starts[item]:j][::-1])
                            after = equal_start(run[i:], self.ids[j:self.ends[item]])
                            matched[j - i] = i + after
                            if before + after >= n:
                                hit[s + i - before:s + i + after] = True
                                items.add(item)
        return np.flatnonzero(hit).tolist(), list({self.item_ids[k] for k in items} - {None})


def benchmark_slices(benchmark: DataFrame, slice_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items that have words, as word lists, in slices of about ``slice_words`` words."""
    held, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := words_of((text or "").encode()):
            held.append((item_id, words))
            size += len(words)
        if size >= slice_words:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep_text: bool = False,
                       window_words: int = WINDOW_WORDS, slice_words: int = SLICE_WORDS) -> DataFrame:
    """Add to each document ``n_words``, ``n_hit`` (words inside a benchmark
    window), ``items`` (sorted ids of the items with such a window) and
    ``contaminated`` (at least a twentieth of the words is hit).

    Null and empty texts have no words and are clean, and so are all documents
    if the benchmark is empty. An item shorter than a window is one window. Items
    without an id mark words but are not listed. Other columns pass through,
    except those named like an added one, which are replaced.
    """
    found = docs.drop("n_words", "n_hit", "items", "contaminated")
    passes = 0
    for items in benchmark_slices(benchmark, slice_words):
        if passes:
            found = stored(found, "contamination")
        found = _scan(found, FingerprintIndex(items, window_words), passes)
        passes += 1
    if not passes:
        found, passes = _scan(found, None, 0), 1
    hits = F.array_distinct(F.concat(*[F.col(f"_hits{k}") for k in range(passes)]))
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"_items{k}") for k in range(passes)])))
    kept = [c for c in docs.columns if c in found.columns and (keep_text or c != "text")]
    return found.select(*kept, F.col("_words0").alias("n_words"), F.size(hits).cast("long").alias("n_hit"),
                        items.alias("items")).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def _scan(docs: DataFrame, index: FingerprintIndex | None, k: int) -> DataFrame:
    """One pass over the texts with one slice of the benchmark."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def scan(text: bytes | None) -> tuple[int, list[int], list[str]]:
        words = words_of(text)
        return len(words), *(sent.value.find(words) if sent.value else ([], []))

    return map_text(docs, scan, f"_words{k} long, _hits{k} array<int>, _items{k} array<string>", keep_text=True)
