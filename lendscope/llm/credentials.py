"""Secrets in texts, also where they are encoded, escaped or compressed, layer within layer.

A worklist holds the layers of a text, the text itself first. Each one is searched for
secrets, and what can be unwrapped in it joins the list: URL and Unicode escapes are
resolved, base64 runs decoded, compressed ones expanded. It ends when nothing new comes
up; a layer seen before at the same place isn't followed again. Whatever is found in a
layer is reported where its encoded form stands in the text.
"""

from __future__ import annotations

import bz2
import lzma
import re
import zlib
from base64 import b64decode
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from lendscope.llm.common import map_text

#: Kinds of secrets in the order in which they are listed. The value of an assignment needs eight characters.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
KINDS = {"assign": ASSIGNMENT, "access": re.compile(r"AKIA[A-Z0-9]{12,}"), "hex": re.compile(r"[0-9a-f]{32,}")}
LEAST_VALUE = 8

ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Parts of such a run that may stand for themselves: names in a path, or joined by a hyphen.
PARTS = re.compile(r"[^/]{16,}"), re.compile(r"[^_-]{16,}")
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f]")
EXPANDERS = {b"\x1f\x8b": lambda: zlib.decompressobj(47), b"\x78": lambda: zlib.decompressobj(47),
             b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}
#: Bytes that the compressed layers of one text may expand to in all. Small texts can hold
#: archives that fill any memory; those beyond this stay closed and are counted.
MOST_EXPANDED = 1 << 26

#: Turns a stretch of a layer into the stretch of the text that it comes from.
Place = Callable[[int, int], tuple[int, int]]


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind's number, end) of each secret in plain sight."""
    for number, pattern in enumerate(KINDS.values()):
        for found in pattern.finditer(text):
            if pattern is not ASSIGNMENT or len(found[2]) >= LEAST_VALUE:
                yield found.start(), number, found.end()


def unescaped(text: str, place: Place) -> Iterator[tuple[str, Place]]:
    """The text with its escapes resolved once, if it has any."""
    parts, starts, origins, length, at = [], [], [], 0, 0

    def add(part: str, start: int, end: int) -> None:
        nonlocal length
        if part:
            parts.append(part)
            starts.append(length)
            origins.append((start, end, len(part) == end - start))
            length += len(part)

    for found in ESCAPED.finditer(text):
        add(text[at:found.start()], at, found.start())
        at = found.end()
        code = bytes.fromhex(found[0].replace("%", "").replace("\\u", ""))
        add(code.decode("utf-8" if found[0][0] == "%" else "utf-16-be", "replace"), found.start(), at)
    if not at:
        return
    add(text[at:], at, len(text))

    def within(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        (from_start, _, plain), (to_start, to_end, to_plain) = origins[i], origins[j]
        return place(from_start + (start - starts[i] if plain else 0), to_start + end - starts[j] if to_plain else to_end)

    yield "".join(parts), within


def expanded(code: bytes, most: int) -> tuple[bytes, bool]:
    """The bytes, expanded while they are compressed, and whether that took all of them."""
    while opener := next((make for start, make in EXPANDERS.items() if code.startswith(start)), None):
        try:
            opened = opener()
            inner = opened.decompress(code, most + 1)
        except (zlib.error, lzma.LZMAError, OSError):
            break
        if len(inner) > most:
            return b"", False
        if not inner or inner == code:
            break
        code, most = inner, most - len(inner)
    return code, True


def readable(code: bytes) -> str | None:
    try:
        text = code.decode()
    except UnicodeDecodeError:
        return None
    return None if not text or CONTROL.search(text) else text


def decoded_run(text: str, at: int, end: int, place: Place, most: int) -> tuple[str | None, Place, int]:
    """What the base64 run says (None if nothing readable), where it stands, and how many
    bytes it expanded to (more than ``most`` if it stays closed)."""
    run = text[at:end].rstrip("=").replace("-", "+").replace("_", "/")
    code = b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
    inner, complete = expanded(code, most)
    if not complete:
        return None, place, most + 1
    said = readable(inner)
    if said is None or inner is not code:
        return said, lambda start, stop: place(at, end), len(inner) if inner is not code else 0
    sizes = None if said.isascii() else [0, *accumulate(len(c.encode()) for c in said)]

    def within(start: int, stop: int) -> tuple[int, int]:
        first, last = (sizes[start], sizes[stop]) if sizes else (start, stop)
        return place(at + first // 3 * 4, min(end, at + -(-last // 3) * 4))

    return said, within, 0


def find_in_text(text: str) -> tuple[list[tuple[int, int, int, int]], int]:
    """(start, kind's number, end, layer) of all secrets, in order, and how many compressed layers stayed closed."""
    layers: deque[tuple[str, Place, int]] = deque([(text, lambda start, end: (start, end), 0)])
    seen, found, left, closed = set(), {}, MOST_EXPANDED, set()

    def follow(inner: str, place: Place, layer: int) -> None:
        key = inner, place(0, len(inner))
        if inner and key not in seen:
            seen.add(key)
            layers.append((inner, place, layer))

    while layers:
        inner, place, layer = layers.popleft()
        for start, kind, end in matches(inner):
            first, last = place(start, end)
            found.setdefault((first, kind, last), layer)
        for run in BASE64.finditer(inner):
            stretches = {run.span(), *((run.start() + p.start(), run.start() + p.end()) for part in PARTS for p in part.finditer(run[0]))}
            for at, end in sorted(stretches):
                said, within, size = decoded_run(inner, at, end, place, left)
                if size > left:
                    closed.add(place(at, end))
                else:
                    left -= size
                    if said is not None:
                        follow(said, within, layer + 1)
        for resolved, within in unescaped(inner, place):
            follow(resolved, within, layer + 1)
    return sorted((*span, layer) for span, layer in found.items()), len(closed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``secrets`` and ``closed_layers`` to documents, in place of ``text``.

    ``secrets`` is an array of (kind, start, end, layer), ordered by start, kind and end:
    where the secret, or what encodes it, stands in the text (in code points, ``end``
    exclusive), and how many layers lie around it, 0 for plain sight. Assignments are
    reported with their key. ``closed_layers`` counts compressed layers left closed
    because they expand beyond ``MOST_EXPANDED``. Null and empty texts have no secrets;
    all other columns pass through, so repeated rows stay.
    """
    names = list(KINDS)

    def per_text(text: bytes | None) -> tuple:
        found, closed = find_in_text((text or b"").decode(errors="replace"))
        return [{"kind": names[k], "start": s, "end": e, "layer": n} for s, k, e, n in found], closed

    return map_text(docs, per_text, "secrets array<struct<kind: string, start: int, end: int, layer: int>>, closed_layers int")
