"""Minimal perfect hashing: each of n known 64-bit keys gets a slot of its own from 0 to n - 1."""

from __future__ import annotations

import numpy as np

from roamcart.llm.words import U64, mix

KEYS_PER_BUCKET = 4


def _tried(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix(mix(keys.view(U64)) + seeds.astype(U64) * U64(0x9E3779B97F4A7C15)) % U64(max(1, n))).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements that give each of n distinct keys its own slot from 0 to n - 1, and those slots.

    Large buckets of keys look for a seed under which all their slots are free;
    buckets of one key name their slot outright, as a negative number. Keys that
    are not distinct raise a ValueError.
    """
    n = len(keys)
    if len(np.unique(keys)) < n:
        raise ValueError("a key occurs more than once")
    buckets = max(1, -(-n // KEYS_PER_BUCKET))
    bucket = (mix(keys.view(U64)) % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    begins = np.cumsum(sizes) - sizes
    moves, slots, free = np.zeros(buckets, np.int32), np.zeros(n, np.int64), np.ones(n, bool)
    for b in np.argsort(-sizes, kind="stable"):
        own = order[begins[b]:begins[b] + sizes[b]]
        if len(own) < 2:
            break
        seed = 0
        while True:
            tried = _tried(keys[own], np.arange(seed, seed + 64)[:, None], n)
            ordered = np.sort(tried, axis=1)
            fits = free[tried].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if fits.any():
                break
            seed += 64
        moves[b] = seed + int(fits.argmax())
        slots[own] = tried[fits.argmax()]
        free[slots[own]] = False
    single = np.flatnonzero(sizes == 1)
    rest = np.flatnonzero(free)
    moves[single] = -rest - 1
    slots[order[begins[single]]] = rest
    return moves, slots


def slots_of(keys: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key, by the displacements; that of an unknown key means nothing."""
    move = moves[(mix(keys.view(U64)) % U64(len(moves))).astype(np.int64)]
    return np.where(move < 0, -1 - move, _tried(keys, np.maximum(move, 0), n))
