"""Document fingerprints by winnowing.

Every run of `GRAM` code points is hashed; of each window of consecutive hashes the smallest is
selected, the rightmost of equal ones, with its position. Any passage of GRAM + WINDOW - 1 code
points that two texts share therefore leaves a common hash in both fingerprints. Shorter texts have
smaller windows, and very short ones shorter runs, so that half of a text is enough at any length. What a
larger window selects, a smaller one selects too, so texts of different lengths stay comparable."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Code points in a run, and the most hashes in a window.
GRAM, WINDOW = 16, 97
_STRETCH = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    count = _STRETCH + GRAM + WINDOW
    made = []
    for factor in (_BASE, _INVERSE):
        powers = np.full(count, factor, np.uint64)
        powers[0] = 1
        made.append(np.multiply.accumulate(powers))
    return made[0], made[1]


def gram_hashes(codes: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of all runs of `gram` code points (up to a stretch of text), from running sums."""
    up, down = _powers()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * down[: len(codes)], out=sums[1:])
    mixed = (sums[gram:] - sums[:-gram]) * up[gram - 1 : len(codes)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(32)


def window_size(length: int) -> int:
    """Hashes in a window for a text of `length` code points: half the text has four windows, up to `WINDOW`."""
    return min(WINDOW, max(1, ((length + 1) // 2 - GRAM + 1) // 4))


def gram_sizes(length: int) -> list[int]:
    """Lengths of the runs hashed in a text of `length` code points.

    Where half the text is shorter than `GRAM`, these are the largest power of two that fits into the
    half and the next one, which a text up to twice as long has too."""
    half = (length + 1) // 2
    if half >= GRAM:
        return [GRAM]
    size = 1 << half.bit_length() - 1 if half else 0
    return [g for g in (size, 2 * size) if 0 < g <= length]


def _selected(codes: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of the runs of `gram` code points and their positions, in order."""
    window = min(window, len(codes) - gram + 1)
    hashes, places = [], []
    last = len(codes) - gram - window + 2
    for start in range(0, last, _STRETCH):
        found = gram_hashes(codes[start : min(start + _STRETCH, last) + gram + window - 2], gram)
        # The hash in the high half and the position, counted down, in the low half order as wanted.
        least = found << np.uint64(32) | (np.uint64(2**32 - 1) - np.arange(len(found), dtype=np.uint64))
        span = 1
        while 2 * span <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < window:
            least = np.minimum(least[: len(least) - window + span], least[window - span :])
        least = least[np.concatenate([[True], least[1:] != least[:-1]])]
        hashes.append(least >> np.uint64(32))
        places.append(start + (2**32 - 1 - (least & np.uint64(2**32 - 1)).astype(np.int64)))
    hashes, places = np.concatenate(hashes).astype(np.uint32), np.concatenate(places)
    new = np.concatenate([[True], places[1:] != places[:-1]])
    return hashes[new], places[new]


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes and their positions in `text`, in order; an empty text has no fingerprint."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    found = [_selected(codes, gram, window_size(len(codes))) for gram in gram_sizes(len(codes))]
    if len(found) == 1:
        return found[0]
    hashes = np.concatenate([np.empty(0, np.uint32), *(h for h, _ in found)])
    places = np.concatenate([np.empty(0, np.int64), *(p for _, p in found)])
    order = np.argsort(places, kind="stable")
    return hashes[order], places[order]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def as_text(hashes: np.ndarray, places: np.ndarray) -> str:
    """`hash:position` in hexadecimal, separated by spaces."""
    return " ".join([f"{h:08x}:{p:x}" for h, p in zip(hashes.tolist(), places.tolist())])
