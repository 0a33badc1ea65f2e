"""SuperMinHash signatures (Ertl, 2017) and LSH banding to group them into candidate buckets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from viewledger.llm.batches import lengths_to_offsets, segment_ids
from viewledger.llm.tokens import GOLDEN_GAMMA, mix64

MAX_SLOTS = 256
# Limits memory use: each element in a batch needs a permutation of one byte per slot.
_ELEMENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Banding:
    """LSH banding of a signature with ``bands * rows`` slots. Two sets are candidates if they match on a whole band."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float, max_slots: int = MAX_SLOTS
    ) -> Banding:
        """Return the most selective banding that stays within ``max_miss_rate`` at this Jaccard similarity."""
        for rows in range(min(max_slots, 16), 0, -1):
            collision_prob = min(similarity**rows, 1 - max_miss_rate)
            bands = math.ceil(math.log(max_miss_rate) / math.log1p(-collision_prob))
            if bands * rows <= max_slots:
                return cls(bands, rows)
        raise ValueError(
            f"{max_slots} slots cannot find a similarity of {similarity} that reliably"
        )

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    def miss_probability(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per signature and band. Each band is hashed with a different seed."""
        by_band = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + by_band[:, :, row])
        return keys


def superminhash(
    elements: np.ndarray, set_sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one signature per set, given the concatenated sets of 64-bit hashes and their sizes.

    Each element seeds its own permutation of the slots and generates the value j + u for the slot of rank j, with u in
    [0, 1); each slot keeps the minimum. An element that is the minimum in one slot is thus unlikely to be so in
    another, which gives lower variance than independent hash functions. Values are fixed-point, with the rank in the
    upper 32 bits.
    """
    if not 0 < num_slots <= MAX_SLOTS:
        raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots")
    signatures = np.full((len(set_sizes), num_slots), num_slots << 32, np.uint64)
    set_ids = segment_ids(set_sizes)
    for start in range(0, lengths_to_offsets(set_sizes)[-1], _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_signatures(signatures, elements[batch], set_ids[batch])
    return signatures


def _update_signatures(
    signatures: np.ndarray, states: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place with vectorized Fisher-Yates shuffles, one rank at a time, until none can change."""
    num_slots = signatures.shape[1]
    permutations = np.tile(np.arange(num_slots, dtype=np.uint8), len(states))
    perm_offsets = np.arange(len(states)) * num_slots
    signature_offsets = set_ids * num_slots
    active_sets, set_sizes = np.unique(set_ids, return_counts=True)
    for rank in range(num_slots):
        can_improve = signatures[active_sets].max(axis=1) >= rank << 32
        if not can_improve.all():
            mask = np.repeat(can_improve, set_sizes)
            states = states[mask]
            perm_offsets = perm_offsets[mask]
            signature_offsets = signature_offsets[mask]
            active_sets = active_sets[can_improve]
            set_sizes = set_sizes[can_improve]
            if not len(active_sets):
                return
        states = states + GOLDEN_GAMMA
        random_bits = mix64(states)
        swap_indices = (
            perm_offsets
            + (((random_bits >> 32) * (num_slots - rank)) >> 32).view(np.int64)
            + rank
        )
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            signature_offsets + slot,
            (random_bits & 0xFFFFFFFF) | rank << 32,
        )
