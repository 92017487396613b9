"""Document fingerprints by winnowing.

The letters and digits of a text are hashed in overlapping k-grams, and from
every window of consecutive hashes the smallest is chosen, the rightmost of
equals.  Two texts that share a run of WINDOW + GRAM - 1 letters or digits
always share a fingerprint entry.  Each entry keeps the position, in the
original text, where its k-gram starts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 24
WINDOW = 32


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions of the chosen k-grams, in text order.

    A text with fewer characters than a k-gram counts as one k-gram, and one
    with fewer k-grams than a window as one window.  Case does not matter.  A
    text without letters and digits is hashed as it is; an empty text has no
    entries.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    places = np.flatnonzero((points >= 128) | ((points >= 97) & (points <= 122)) | ((points >= 48) & (points <= 57)))
    if not len(places):
        places = np.arange(len(points))
    if not len(places):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _gram_hashes(points[places].astype(np.uint64), min(gram, len(places)))
    # the smallest key of a window has the smallest hash and, among equals, the rightmost place
    order = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    keys = np.unique(_window_minima((hashes & ~np.uint64(0xFFFFFFFF)) | order, min(window, len(hashes))))
    chosen = np.sort(np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return (hashes[chosen] >> np.uint64(32)).astype(np.int64), places[chosen]


def _gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every run of `gram` values, by doubling runs whose hashes are known."""
    done, hashes = 1, values * np.uint64(0x9E3779B97F4A7C15)
    total, covered = None, 0
    while True:
        if gram & done:
            if total is None:
                total = hashes
            else:
                size = len(values) - covered - done + 1
                total = _mix(total[:size], hashes[covered : covered + size])
            covered += done
        if covered == gram:
            return _mix(total, np.uint64(gram))
        hashes = _mix(hashes[:-done], hashes[done:])
        done *= 2


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + right
    return mixed ^ (mixed >> np.uint64(29))


def _window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """The minimum of every run of `window` keys: running minima of blocks from both ends."""
    blocks = -(-len(keys) // window)
    padded = np.full(blocks * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(blocks, window)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(keys) - window + 1
    return np.minimum(backward[:windows], forward[window - 1 : window - 1 + windows])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: an array of (hash, position); NULL counts as empty."""

    @F.arrow_udf("array<struct<hash: bigint, position: int>>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [winnow(t.as_py() or "") for t in texts]
        empty = np.empty(0, np.int64)
        borders = np.cumsum([0, *(len(h) for h, _ in found)], dtype=np.int32)
        hashes = pa.array(np.concatenate([empty, *(h for h, _ in found)]), pa.int64())
        positions = pa.array(np.concatenate([empty, *(p for _, p in found)]), pa.int32())
        entries = pa.StructArray.from_arrays([hashes, positions], names=["hash", "position"])
        return pa.ListArray.from_arrays(pa.array(borders), entries)

    return fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of distinct hashes that two fingerprints have in common; 1 for two empty ones."""
    one, other = one["hash"], other["hash"]
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / union)


def as_text(entries: Column) -> Column:
    """A fingerprint as text: `hash@position` entries, the hash in hexadecimal."""
    return F.array_join(F.transform(entries, lambda e: F.concat(F.lower(F.hex(e["hash"])), F.lit("@"), e["position"].cast("string"))), " ")
