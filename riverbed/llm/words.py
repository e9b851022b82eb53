"""Words as numbers: stable 64-bit hashes of words and of runs of words, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the polynomial below
CHUNK_WORDS = 1 << 20


def word_hashes(words: list[bytes] | list[str]) -> np.ndarray:
    """One hash per word, equal on every machine."""
    parts = [pd.util.hash_array(np.array(words[i:i + CHUNK_WORDS], dtype=object), categorize=True)
             for i in range(0, len(words), CHUNK_WORDS)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``length`` words, by the place where it starts."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * BASE + hashes[i:i + count]
    return mixed(total)


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit values, first all first bytes, then all second ones:
    sorted or small values then compress to almost nothing."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    full = np.zeros((planes.shape[1], 8), np.uint8)
    full[:, :width] = planes.T
    return full.view("<i8").ravel()


def in_chunks(batches: Iterator[pd.DataFrame], column: str, size: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames whose ``column`` holds about ``size`` characters or bytes
    (one row at least), so that memory depends on neither batch size nor neighbouring long texts."""
    for batch in batches:
        ends = batch[column].str.len().fillna(0).cumsum()
        for _, chunk in batch.groupby((ends // size).to_numpy(), sort=False):
            yield chunk
