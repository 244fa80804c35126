"""Logistic context mixing of bit predictors (Mahoney, 2005), run by each task on a single shard.

An n-gram (`gram`) is a byte and its preceding bytes, packed into an integer with the last byte
least significant. For each bit of that byte, one predictor per order looks up the hash of its
context: the preceding `order` bytes and the preceding bits of the current byte. A mixer combines
their logits using weights that are selected by a gate and learnt online. An adaptive probability
map (APM) then refines the result.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from hearthgrid.llm.batches import mix64
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ORDER = 5
N_INPUTS = MAX_ORDER + 1
PSEUDO_COUNT = 0.2
CONFIDENCE_LEVELS = 12
N_GATES = (N_INPUTS + 1) * CONFIDENCE_LEVELS * 2
MAP_KNOTS = 25
N_PARAMETERS = N_GATES * N_INPUTS + 256 * MAP_KNOTS
LEARNING_RATE = 0.07
BITS_PER_STEP = 1024


class NgramCounts(NamedTuple):
    """Packed n-grams and their occurrence counts in the training texts."""

    values: np.ndarray
    counts: np.ndarray

    def bits(self) -> np.ndarray:
        """Return the eight bits of each n-gram's last byte, most significant first."""
        return (self.values[:, None] >> np.arange(7, -1, -1) & 1).ravel()

    def earlier_bits(self) -> np.ndarray:
        """Return the bits preceding each bit in its byte, prefixed with a sentinel 1 bit."""
        return ((self.values[:, None] & 255 | 256) >> np.arange(8, 0, -1)).ravel()

    def contexts(self, order: int) -> np.ndarray:
        """Return each bit's context hash for the given order."""
        earlier_bytes = np.repeat(self.values & (256 ** (order + 1) - 256), 8)
        return mix64((earlier_bytes | self.earlier_bits()).view(np.uint64))


def _bit_counts(
    grams: NgramCounts, source: NgramCounts, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the zeros and ones that follow each bit's context in `source`."""
    codes, contexts = pd.factorize(
        np.concatenate([source.contexts(order), grams.contexts(order)])
    )
    source_codes, query_codes = np.split(codes, [8 * len(source.values)])
    counts = np.bincount(
        2 * source_codes + source.bits(), np.repeat(source.counts, 8), 2 * len(contexts)
    )
    return counts[2 * query_codes], counts[2 * query_codes + 1]


class Evidence(NamedTuple):
    """Per-bit features (predictor logits, mixer gate and APM context) and the target bit."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_bits: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(
        cls, grams: NgramCounts, sources: Mapping[int, NgramCounts], leave_out: int = 0
    ) -> "Evidence":
        """Build features from all predictors. Orders missing from `sources` use counts from `grams`.

        Training uses leave-one-out counts so that the mixer learns how reliable a context is on
        unseen text. The gate encodes the longest observed context, its frequency, and whether it
        is deterministic (always followed by the same bit).
        """
        bits = grams.bits()
        inputs = np.empty((len(bits), N_INPUTS), np.float32)
        gates = np.zeros(len(bits), np.int64)
        for order in range(N_INPUTS):
            zeros, ones = _bit_counts(grams, sources.get(order, grams), order)
            zeros = zeros - leave_out * (1 - bits)
            ones = ones - leave_out * bits
            inputs[:, order] = np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
            confidence = np.minimum(np.frexp(zeros + ones)[1], CONFIDENCE_LEVELS) - 1
            gate = ((order + 1) * CONFIDENCE_LEVELS + confidence) * 2 + (
                zeros * ones == 0
            )
            gates = np.where(zeros + ones > 0, gate, gates)
        return cls(inputs, gates, grams.earlier_bits(), bits)

    def steps(self, batch_size: int):
        """Yield consecutive mini-batches as `(slice, Evidence)` pairs."""
        for start in range(0, len(self.bits), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield batch_slice, Evidence(*(column[batch_slice] for column in self))


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights for every gate, followed by an identity APM."""
    parameters = np.zeros(N_PARAMETERS)
    parameters[: N_GATES * N_INPUTS] = 1.5 / N_INPUTS
    return parameters


def _forward_pass(
    parameters: np.ndarray, batch: Evidence
) -> list[tuple[np.ndarray, ...]]:
    """Return parameter indices, their inputs, and the logits of a 1 bit for the mixer and the APM.

    The APM adds a correction that is linearly interpolated between knots at integer logits.
    """
    weight_indices = batch.gates[:, None] * N_INPUTS + np.arange(N_INPUTS)
    mixer_logits = np.einsum("ij,ij->i", parameters[weight_indices], batch.inputs)
    knot, fraction = np.divmod(
        np.clip(mixer_logits + MAP_KNOTS // 2, 0, MAP_KNOTS - 1.001), 1
    )
    lower = N_GATES * N_INPUTS + batch.earlier_bits * MAP_KNOTS + knot.astype(np.int64)
    knot_indices = np.column_stack([lower, lower + 1])
    knot_weights = np.column_stack([1 - fraction, fraction])
    apm_logits = mixer_logits + np.einsum(
        "ij,ij->i", parameters[knot_indices], knot_weights
    )
    return [
        (weight_indices, batch.inputs, mixer_logits),
        (knot_indices, knot_weights, apm_logits),
    ]


def train_epoch(
    parameters: np.ndarray, grams: NgramCounts, sources: Mapping[int, NgramCounts]
) -> tuple[np.ndarray, np.ndarray]:
    """Run one online AdaGrad epoch and return the updated parameters and their usage weights.

    Each n-gram is visited once, in hash order, and weighted by its occurrence count.
    """
    train_indices = np.flatnonzero(grams.counts)
    train_indices = train_indices[
        mix64(grams.values[train_indices].view(np.uint64)).argsort()
    ]
    grams = NgramCounts(grams.values[train_indices], grams.counts[train_indices])
    parameters = parameters.copy()
    sample_weights = np.repeat(grams.counts, 8)[:, None]
    squared_grad_sum = np.ones(N_PARAMETERS)
    usage = np.zeros(N_PARAMETERS)
    for batch_slice, batch in Evidence.of(grams, sources, leave_out=1).steps(
        BITS_PER_STEP
    ):
        for param_indices, inputs, logits in _forward_pass(parameters, batch):
            errors = batch.bits - (1 + np.tanh(logits / 2)) / 2
            weighted_inputs = sample_weights[batch_slice] * inputs
            gradient = np.bincount(
                param_indices.ravel(),
                (errors[:, None] * weighted_inputs).ravel(),
                N_PARAMETERS,
            )
            squared_grad_sum += gradient**2
            parameters += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            usage += np.bincount(
                param_indices.ravel(), np.abs(weighted_inputs).ravel(), N_PARAMETERS
            )
    return parameters, usage


def code_lengths(
    parameters: np.ndarray, grams: NgramCounts, sources: Mapping[int, NgramCounts]
) -> np.ndarray:
    """Return the code length, in bits, of each n-gram's last byte under the model."""
    lengths = np.empty(8 * len(grams.values))
    for batch_slice, batch in Evidence.of(grams, sources).steps(64 * BITS_PER_STEP):
        logits = _forward_pass(parameters, batch)[-1][-1]
        lengths[batch_slice] = np.logaddexp(0, logits * (1 - 2 * batch.bits)) / np.log(
            2
        )
    return lengths.reshape(-1, 8).sum(axis=1)
