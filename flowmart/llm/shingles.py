"""Word shingle sets of texts as sorted 64-bit hashes, and keys that alike sets share."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

from flowmart.llm.memory import release

REMEMBERED_WORDS = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Size bands grow by this factor; sets are compared within a band or with the next ones.
BAND_GROWTH = 1.4


class WordHashes(dict):
    """Hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


WORDS = WordHashes()


def forget_words() -> None:
    """Free the remembered words; tasks call it when they end."""
    release(WORDS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    Words are separated by ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle; null and wordless texts have none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = mix(out ^ hashes[i : i + count])
    return np.unique(out)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


@functools.lru_cache(maxsize=4096)
def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """For each band that holds a possible larger partner: its end, its number of parts, and the most differences."""
    largest = size * 100 // percent
    out, start = [], 1
    while start <= largest:
        end = max(start + 1, int(start * BAND_GROWTH))
        if end > size:
            apart = lambda total: total * (100 - percent) // (100 + percent)
            parts = apart(2 * (end - 1)) * 9 // 8 + 1
            out.append((end, parts, apart(size + min(end - 1, largest))))
        start = end
    return out


def alike_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with a Jaccard index of ``percent`` or more share one.

    The hash range is cut into more parts than two such sets can have
    differences, so they agree on some part as a whole.  A part's key names its
    content.  A set leaves out its emptiest parts as long as more parts remain
    than there can be differences: of any two alike sets, the one that leaves out
    more still has a part on which both agree, and the other set keeps it too.
    """
    out = []
    for end, parts, apart in _bands(len(shingles), percent):
        bounds = np.arange(parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        starts = np.searchsorted(shingles, bounds)
        sizes = np.diff(np.r_[starts, len(shingles)])
        enough = np.sort(sizes)[-(apart + 1)]
        sums = np.r_[np.uint64(0), np.cumsum(mix(shingles))]
        content = sums[starts + sizes] - sums[starts]
        part = np.arange(parts, dtype=np.uint64) + np.uint64(end << 32)
        out.append(mix(content ^ mix(part))[sizes >= enough])
    return np.concatenate(out)


def parity_bits(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of ``bits`` bits per set: whether an odd number of its hashes fall on each bit."""
    out = np.empty((len(sets), bits // 8), np.uint8)
    for row, s in zip(out, sets):
        row[:] = np.packbits(np.bincount((s & np.uint64(bits - 1)).view(np.int64), minlength=bits).astype(np.uint8) & 1)
    return out.view(np.uint64)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    at = np.searchsorted(a, b)
    return int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each non-empty set the position of the first set of its group, groups being joined by links.

    Two sets are linked when their Jaccard index is ``percent`` or more.  Bits in
    which their bitmaps differ are at least as many elements in which the sets
    differ, which bounds the overlap from above; only pairs that pass are
    intersected exactly.  A set that is already in a group isn't compared again
    with that group.
    """
    sizes = np.array([len(s) for s in sets])
    bits = parity_bits(sets, 1 << min(14, max(8, int(sizes.max()).bit_length())))
    group, rest = np.full(len(sets), -1), np.arange(len(sets))
    while len(rest):
        root, rest = rest[0], rest[1:]
        group[root], front = root, [root]
        while front and len(rest):
            i = front.pop()
            differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            total = sizes[rest] + sizes[i]
            most = np.minimum((total - differing) // 2, np.minimum(sizes[rest], sizes[i]))
            near = np.flatnonzero(most * (100 + percent) >= percent * total)
            found = [k for k in near if common(sets[rest[k]], sets[i]) * (100 + percent) >= percent * total[k]]
            group[rest[found]] = root
            front += rest[found].tolist()
            rest = np.delete(rest, found)
    return group
