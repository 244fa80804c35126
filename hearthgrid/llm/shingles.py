"""Word shingle sets, and the signatures used to generate candidate pairs for similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthgrid.llm.batches import (
    to_binary_array,
    dictionary_encode_words,
    lengths_to_offsets,
    to_byte_buffers,
    mix64,
    segment_indices,
)
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Sets(NamedTuple):
    """Sets of 64-bit hashes: set `i` is `hashes[offsets[i]:offsets[i + 1]]`, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binaries(cls, values: pa.Array) -> "Sets":
        """Deserialise sets from the output of `to_binaries`."""
        data, offsets = to_byte_buffers(values)
        return cls(data.view(np.uint64), offsets // 8)

    def to_binaries(self) -> pa.Array:
        """Serialise each set to one binary value. Equal sets produce identical bytes."""
        return to_binary_array(self.hashes, self.offsets).cast(pa.binary())

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)


class SignatureBatch(NamedTuple):
    """Signatures for a batch of sets.

    For each set, `rows` holds its index, `groups` its group count, and `needed` the minimum number
    of signatures a similar set must share. `signatures` is the flattened array for all sets.
    """

    rows: np.ndarray
    groups: np.ndarray
    needed: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A text similarity criterion: shingle size in `words` and Jaccard threshold in `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def shingle_sets(self, texts: pa.Array) -> Sets:
        """Return the distinct shingle hashes of each text after ASCII lower-casing.

        A text with at least one word but fewer than `words` is padded to a single shingle.
        """
        vocabulary, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
        vocab_bytes = np.asarray(vocabulary.cast(pa.large_binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[codes]
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(self.words - lengths, 0), 0)
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        lengths = lengths + padding

        rolling_hashes = word_hashes.copy()
        for step in range(1, self.words):
            rolling_hashes[:-step] = (
                rolling_hashes[:-step] * HASH_MULTIPLIER + word_hashes[step:]
            )
        counts = np.maximum(lengths - self.words + 1, 0)
        hashes = mix64(
            rolling_hashes[segment_indices(lengths_to_offsets(lengths)[:-1], counts)]
        )

        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_mask = np.ones(len(hashes) + 1, bool)
        distinct_mask[1:-1] = hashes[1:] != hashes[:-1]
        distinct_mask[offsets] = True
        return Sets(
            hashes[distinct_mask[:-1]], lengths_to_offsets(distinct_mask)[offsets]
        )

    def tolerance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size to a similar set, for each set size."""
        return (100 - self.percent) * sizes // self.percent

    def _level(self, sizes: np.ndarray) -> np.ndarray:
        """Return log2 of the group count, a power of two above the tolerance with 25% headroom."""
        return np.frexp(self.tolerance(sizes) * 5 // 4 + 1)[1].astype(np.int64)

    def signatures(self, sets: Sets) -> Iterator[SignatureBatch]:
        """Yield signatures for every set at its own level, then at each lower level it needs.

        A set's shingles are hash-partitioned into groups, with one signature per group. Similar
        sets differ in at most `tolerance` signatures. A pair is compared at the smaller set's
        level, so each set gets signatures at every level that a smaller match could have.
        """
        levels = self._level(sets.sizes)
        min_levels = self._level(-(-self.percent * sets.sizes // 100))
        for step in range((levels - min_levels).max() + 1):
            rows = np.flatnonzero(levels - step >= min_levels)
            n_groups = 1 << (levels[rows] - step)
            sizes = sets.sizes[rows]
            hashes = sets.hashes[segment_indices(sets.offsets[rows], sizes)]
            group_ids = hashes.view(np.int64) & np.repeat(n_groups - 1, sizes)
            signatures = mix64(segment_indices(n_groups, n_groups).view(np.uint64))
            np.add.at(
                signatures,
                np.repeat(lengths_to_offsets(n_groups)[:-1], sizes) + group_ids,
                hashes,
            )
            yield SignatureBatch(
                rows,
                n_groups,
                n_groups - self.tolerance(sizes),
                signatures.view(np.int64),
            )
