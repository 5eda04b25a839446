"""Minimal perfect hashing of integer keys by hash and displace.

Keys are thrown into small buckets; each bucket, largest first, gets a number
that moves all of its keys to free slots of a table as large as the key set.
A bucket of one key simply names its slot.  Looking a key up takes two hashes,
whatever the number of keys; a stored fingerprint tells unknown keys apart.
"""

from __future__ import annotations

import numpy as np

TRIES = 64


def mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A well-spread 64-bit hash of integer keys."""
    x = keys.astype(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of a key that do not take part in finding its slot."""
    return (mix(keys, 2**40) >> np.uint64(32)).astype("<u4")


def build(keys: np.ndarray) -> np.ndarray:
    """Displacements for distinct integer keys, one for each of the `len(keys) // 3 + 1` buckets."""
    size = len(keys)
    moves = np.zeros(size // 3 + 1, "<i4")
    bucket = (mix(keys, 0) % np.uint64(len(moves))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=len(moves))
    ends = np.cumsum(counts)
    free = np.ones(size, bool)
    for b in np.argsort(-counts, kind="stable"):
        if counts[b] < 2:
            break
        own = keys[order[ends[b] - counts[b] : ends[b]]]
        seed = 1
        while True:
            seeds = np.arange(seed, seed + TRIES)
            slots = (mix(own[None, :], seeds[:, None]) % np.uint64(size)).astype(np.int64)
            slots.sort(axis=1)
            fits = free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
            if fits.any():
                pick = int(fits.argmax())
                moves[b], free[slots[pick]] = seeds[pick], False
                break
            seed += TRIES
    alone = np.flatnonzero(counts == 1)
    moves[alone] = -np.flatnonzero(free)[: len(alone)] - 1
    return moves


def slots_of(keys: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """Slot of each key; a key that was not in the set gets some slot too, so compare fingerprints."""
    move = moves[(mix(keys, 0) % np.uint64(len(moves))).astype(np.int64)].astype(np.int64)
    placed = (mix(keys, np.maximum(move, 0)) % np.uint64(max(size, 1))).astype(np.int64)
    return np.where(move < 0, -move - 1, placed)
