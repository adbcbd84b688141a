"""Vectorised word hashing for batches of texts.

A word is a run of characters other than space and the control characters tab
to carriage return. Texts are hashed as UTF-8 bytes with numpy, a few hundred
thousand bytes at a time, so memory does not depend on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from costlane.llm.process_cache import cached

WORD = r"[^\x20\x09-\x0D]+"
_SECTION = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Also every ASCII mark, for comparisons in which punctuation doesn't count.
_SPACE_OR_MARK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, at least ``size`` of them."""
    def make(length: int) -> np.ndarray:
        table = np.full(length, base, np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)

    usual = 2 * _SECTION
    return cached(("powers", base), lambda: make(usual)) if size <= usual else make(size)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_section(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``."""
    inside = np.concatenate(([False], ~gap[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data))[: len(data)], out=total[1:])
    value = (total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64)), starts


def hash_words(texts: Sequence[str | None], marks: bool = True) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order, with A-Z in lower case. Without
    ``marks``, ASCII punctuation separates words too. A null text has no words."""
    gap = _SPACE if marks else _SPACE_OR_MARK
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(raw) > _SECTION:
            yield from _hash_group(group, gap)
            group, size = [], 0
        group.append(raw)
        size += len(raw) + 1
    if group:
        yield from _hash_group(group, gap)


def _hash_group(group: list[bytes], gap: np.ndarray) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(group), np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _SECTION, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        section_hashes, section_starts = _hash_section(data[at:end], gap)
        hashes.append(section_hashes)
        starts.append(section_starts + at)
        at = end
    lengths = np.array([len(raw) + 1 for raw in group])
    begins = np.concatenate(([0], np.cumsum(lengths)))
    cuts = np.searchsorted(np.concatenate(starts) if starts else np.zeros(0, np.int64), begins)
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield joined[first:last]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words, in order; of fewer words, one hash
    of the whole sequence; none of no words."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for offset in range(width):
        runs = mix(runs * np.uint64(_BASE) + words[offset: offset + len(runs)])
    return runs
