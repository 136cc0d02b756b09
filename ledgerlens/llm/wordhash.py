"""64-bit hashes of words and word shingles, computed on whole byte buffers with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased; the
helpers run inside Spark tasks on one text at a time and never need more than a
few multiples of the segment length in memory besides the result.
"""

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = b" \t\n\v\f\r"
SEGMENT = 1 << 18

_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``size`` of each."""
    size = 1 << max(size, SEGMENT + 1).bit_length()
    if size not in _POWERS:
        inverse = pow(_BASE, -1, 2**64)
        both = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS.clear()
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def _segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    space = np.ones(len(codes) + 2, dtype=np.int8)
    space[1:-1] = _SPACE[codes]
    edges = np.diff(space)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = _powers(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[codes] * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of ``text``, which must be in lower case already."""
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + SEGMENT)
        while end < len(text) and text[end] not in SPACES:
            end += 1
        hashes, starts, ends = _segment(text[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts, strict=True)))


def word_hashes(text: bytes) -> np.ndarray:
    """One uint64 per word of the UTF-8 ``text``, in order."""
    return word_spans(text.translate(LOWER))[0]


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.full(count, len(words) if len(words) < width else width, dtype=np.uint64)
    for k in range(min(width, len(words))):
        total = mix(total + words[k : k + count])
    return np.unique(total)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in order; the cost does not depend on the width."""
    if len(words) < width:
        return words[:0]
    up, down = _powers(len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(words) - width + 1])
