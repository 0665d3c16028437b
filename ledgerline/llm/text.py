"""Vectorised word and shingle hashing for tasks that read whole texts in Arrow batches.

A word is a maximal run of bytes other than ASCII white space, by default with A-Z lower-cased.  Words
become 64-bit polynomial hashes computed over many texts at once, so the cost is a few
nanoseconds a character and memory follows the block size, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.random.RandomState(7).randint(1, 2**63 - 1, 8, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BYTE = np.random.RandomState(11).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_POWERS: dict[str, np.ndarray] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, grown on demand."""
    if len(_POWERS.get("up", ())) < length:
        size = max(length, 2 * BLOCK_BYTES)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def blocks(texts: list[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in runs of about ``block_bytes``, each with the index of its first text.

    A null text counts as empty; a text longer than a block is a run of its own.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > block_bytes:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def word_hashes(texts: list[bytes], breaks: bytes = b"\n", *, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start (n + 1 offsets).

    ``cased`` keeps A-Z and a-z apart.
    """
    joined = np.frombuffer(b"\n" + breaks.join(texts) + b"\n", np.uint8)
    space = _SPACE[joined]
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[0::2], turns[1::2]
    up, down = _powers(len(joined) + 1)
    sums = np.cumsum((_CASED if cased else _BYTE)[joined] * up[: len(joined)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    ends_of_texts = np.cumsum([len(t) + len(breaks) for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text of fewer words, but not none, has its whole sequence as one shingle; a text without
    words, or null, has the empty set.
    """
    for _, held in blocks(texts):
        words, offsets = word_hashes(held)
        total = len(words)
        rolled = np.zeros(max(0, total - width + 1), np.uint64)
        for k in range(width):
            rolled += words[k : len(rolled) + k] * _MULTIPLIERS[k]
        rolled = mix(rolled)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * _MULTIPLIERS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def sequence_hashes(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each run ``words[offsets[i]:offsets[i + 1]]``, order and length included."""
    _, down = _powers(len(words) + 1)
    up = _POWERS["up"]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    runs = (sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]]
    return mix(runs + np.diff(offsets).astype(np.uint64) * _MULTIPLIERS[7])


class Runs:
    """Hashes of any runs of a sequence of word hashes, each from two sums."""

    def __init__(self, words: np.ndarray):
        up, self._down = _powers(len(words) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each ``words[start:end]``, order and length included."""
        runs = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(runs + (ends - starts).astype(np.uint64) * _MULTIPLIERS[7])


def word_starts(text: bytes) -> np.ndarray:
    """Where each word of ``text`` starts."""
    space = _SPACE[np.frombuffer(b"\n" + text, np.uint8)]
    return np.flatnonzero(space[:-1] & ~space[1:])


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a bigint column."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
