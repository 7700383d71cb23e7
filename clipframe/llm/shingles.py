"""Word shingles of whole texts as sorted sets of 64-bit numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (lower case in A-Z, split at ASCII white space), and each text's number of words."""
    stripped = [t.lower().strip() for t in texts]
    filled = [t for t in stripped if t]
    sizes = np.zeros(len(texts), np.int64)
    if not filled:
        return np.zeros(0, np.uint64), sizes
    split = pc.ascii_split_whitespace(pa.array(filled, pa.binary()).cast(pa.string()))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    sizes[[bool(t) for t in stripped]] = np.diff(split.offsets.to_numpy())
    return hashes[words.indices.to_numpy()], sizes


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text, sorted, one text after the other, and their number.

    A text with fewer words is one shingle of all its words; a text without words has none."""
    words, sizes = word_hashes(texts)
    power = np.cumprod(np.full(width, ODD))
    chained = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j in range(width):
        chained += words[j : j + len(chained)] * power[j]
    chained = mixed(chained)
    sets, counts, at = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64), 0
    for i, n in enumerate(sizes.tolist()):
        if n >= width:
            own = np.sort(chained[at : at + n - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            sets.append(mixed((words[at : at + n] * power[:n]).sum(keepdims=True) + np.uint64(n)))
        counts[i] = len(sets[-1]) if n else 0
        at += n
    return np.concatenate(sets), counts
