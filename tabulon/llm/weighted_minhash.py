"""Improved consistent weighted sampling: signatures whose agreement is weighted Jaccard similarity.

For sample ``k`` every shingle has fixed random values ``r, c ~ Gamma(2, 1)`` and
``b ~ Uniform(0, 1)``. A shingle of weight ``w`` gets ``t = floor(ln w / r + b)`` and
``ln a = ln c - r (t - b) - r``; the sample is the pair (shingle, t) with the least ``a``. Two texts
draw the same sample with a probability equal to their weighted Jaccard similarity.

The random values come from a table with one row per slot, and a shingle's slot is part of its
hash. Most shingles have a weight of one or just below. At weight one ``a`` depends on the slot alone: the
table holds the rank of every slot, and a text's sample is a plain minimum over 16-bit ranks. A smaller weight can
only raise ``a``, so that minimum is right unless it raises the one found; then all shingles are compared.
"""

from __future__ import annotations

import numpy as np

from tabulon.llm.text_arrays import mix
from tabulon.llm.worker_tables import worker_table

SLOTS = 1 << 13
BANDS, ROWS = 32, 8
SAMPLES = BANDS * ROWS
NEARLY_ONE = 0.98


class _Tables:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = (SLOTS, SAMPLES)
        self.r = rng.standard_gamma(2.0, shape, dtype=np.float32)
        self.log_c = np.log(rng.standard_gamma(2.0, shape, dtype=np.float32))
        self.b = rng.random(shape, dtype=np.float32)
        log_a = self.log_c + self.r * self.b - self.r
        self.slot_of_rank, self.rank = (np.empty(shape, dtype=np.uint16) for _ in range(2))
        for k in range(SAMPLES):  # one column at a time keeps a worker's peak memory low
            order = np.argsort(log_a[:, k], kind="stable")
            self.slot_of_rank[:, k] = order
            self.rank[order, k] = np.arange(SLOTS, dtype=np.uint16)
            log_a[:, k] = log_a[order, k]
        self.log_a_of_rank = log_a
        self.first_in_slot = np.zeros(SLOTS, dtype=np.int64)


def signature(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` 64-bit samples of a text, given its distinct shingle hashes in rising order."""
    tables, every = worker_table(_Tables), np.arange(SAMPLES)
    slots = (shingles & np.uint64(SLOTS - 1)).astype(np.int64)
    best = np.full(SAMPLES, np.inf, dtype=np.float32)
    sample = np.zeros(SAMPLES, dtype=np.uint64)
    level = np.zeros(SAMPLES, dtype=np.int64)

    plain = (weights >= NEARLY_ONE) & (weights <= 1.0)
    if plain.any():
        own, own_slots, log_w = shingles[plain], slots[plain], np.log(weights[plain]).astype(np.float32)
        tables.first_in_slot[own_slots[::-1]] = np.arange(len(own))[::-1]  # the smallest hash of each slot stays
        at = np.unique(own_slots)
        rank = np.full(SAMPLES, SLOTS - 1, dtype=np.uint16)
        for i in range(0, len(at), 2048):
            np.minimum(rank, tables.rank[at[i : i + 2048]].min(axis=0), out=rank)
        best = tables.log_a_of_rank[rank, every]
        slot = tables.slot_of_rank[rank, every]
        first = tables.first_in_slot[slot]
        sample = own[first]
        for k in np.flatnonzero(np.floor(log_w[first] / tables.r[slot, every] + tables.b[slot, every])):
            r, b = tables.r[own_slots, k], tables.b[own_slots, k]
            t = np.floor(log_w / r + b)
            log_a = tables.log_c[own_slots, k] - r * (t - b) - r
            least = log_a.argmin()
            best[k], sample[k], level[k] = log_a[least], own[least], t[least]
    own, at = shingles[~plain], slots[~plain]
    log_w = np.log(weights[~plain]).astype(np.float32)[:, None]
    for i in range(0, len(at), 512):
        some = at[i : i + 512]
        r, b = tables.r[some], tables.b[some]
        t = np.floor(log_w[i : i + 512] / r + b)
        log_a = tables.log_c[some] - r * (t - b) - r
        first = log_a.argmin(axis=0)
        least = log_a[first, every]
        better = least < best
        best = np.where(better, least, best)
        sample = np.where(better, own[i : i + 512][first], sample)
        level = np.where(better, t[first, every].astype(np.int64), level)
    return mix(sample ^ mix(level.astype(np.uint64)))


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``ROWS`` samples; texts that agree on a whole band share its key."""
    bands = samples.reshape(BANDS, ROWS)
    key = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for k in range(ROWS):
        key = mix(key ^ bands[:, k]) + np.uint64(k)
    return key.view(np.int64)


def weighted_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Sum of the smaller weights over the sum of the larger ones; one for two empty texts."""
    _, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(wa[ia], wb[ib]).sum())
    total = float(wa.sum() + wb.sum()) - shared
    return shared / total if total else 1.0
