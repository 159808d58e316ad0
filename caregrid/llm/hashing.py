"""Hashes of word windows, computed inside tasks on NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import xxhash

# Bytes that a word can hold: 0-9, A-Z (lower-cased), a-z and all of non-ASCII.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def blank_words(text: str) -> list[bytes]:
    """Words between spaces, tabs and line breaks (U+0009 to U+000D)."""
    return text.encode("utf-8", "surrogatepass").split()


def letter_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` consecutive words, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return mix(out)


def map_groups(work: Callable[[dict], dict | None], keys: Sequence[str]) -> Callable:
    """A function for ``mapInPandas`` over frames sorted by ``keys``. It hands
    every group of two rows or more to ``work`` as arrays by column name, and
    puts together what comes back. Holds one frame and one group at a time."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in chain(frames, [None]):
            last = frame is None
            if held is not None:
                frame = held if last else pd.concat([held, frame], ignore_index=True)
            if frame is None or not len(frame):
                continue
            columns = {c: frame[c].to_numpy() for c in frame}
            values = frame[list(keys)].to_numpy()
            edges = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1), True])
            # The last group may go on in the next frame.
            ends = edges if last else edges[:-1]
            groups = ({c: v[a:b] for c, v in columns.items()} for a, b in pairwise(ends) if b - a > 1)
            found = [r for r in map(work, groups) if r is not None]
            if found:
                yield pd.DataFrame({c: np.concatenate([r[c] for r in found]) for c in found[0]})
            held = frame.iloc[edges[-2]:]

    return run
