"""A small neural network that predicts a word's code from its left and right context.

A code is a mixed-radix number. Each context word is the sum of the embeddings of its first digit
and its full code. These vectors are concatenated and passed through one hidden layer. Hierarchical
softmax then predicts one digit at a time, giving exact probabilities over all codes from a few
small softmaxes. The preceding digits select the next digit's priors and hidden-layer sign flips.

Inputs are *sequences*: rows of consecutive codes, with ``radius`` extra context codes on each side.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

DIGIT_RADICES = (64, 16, 8, 8)
NUM_CODES = math.prod(DIGIT_RADICES)
CODES_PER_ENDING = NUM_CODES // DIGIT_RADICES[0]
# Padding code for positions outside a text. It is used as context but never predicted.
BOUNDARY_CODE = NUM_CODES
# Softmax approximates exp(s) as (1 + s / 16) ** 16. It is much faster and still sums to exactly 1.
SQUARINGS = 4
LEAST_BASE, GREATEST_BASE = 0.25, 4.0


class Weights(NamedTuple):
    """The network parameters, or their gradients."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @property
    def radius(self) -> int:
        """Number of context words on each side of the target."""
        return len(self.hidden) // (2 * self.embedding.shape[1])

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def filled_with(self, flat: np.ndarray) -> "Weights":
        """Unflatten a vector into views with the same shapes as these parameters."""
        parts = np.split(flat, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(p.reshape(param.shape) for p, param in zip(parts, self, strict=True))
        )


class Digit(NamedTuple):
    """Non-trainable values for one digit. ``signs`` and ``priors`` have one row per prefix."""

    unit: int
    outputs: slice
    signs: np.ndarray
    priors: np.ndarray


class _DigitPrediction(NamedTuple):
    """One digit's signed activations, unnormalized scores, row sums and flat target indices."""

    signs: np.ndarray
    seen: np.ndarray
    bases: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


def build_code_tree(code_counts: np.ndarray, hidden_size: int) -> list[Digit]:
    """Build the softmax tree, with priors that make an untrained network predict by frequency."""
    rng = np.random.RandomState(0)
    tree = []
    n_prefixes = 1
    offset = 0
    for radix in DIGIT_RADICES:
        counts = (code_counts + 0.1).reshape(n_prefixes, radix, -1).sum(axis=2)
        priors = np.float32(counts / counts.sum(axis=1, keepdims=True))
        signs = rng.choice(np.float32([-1, 1]), (n_prefixes, hidden_size))
        tree.append(
            Digit(
                NUM_CODES // counts.size, slice(offset, offset + radix), signs, priors
            )
        )
        n_prefixes, offset = counts.size, offset + radix
    return tree


def initial_weights(
    radius: int, embedding_size: int, hidden_size: int, seed: int
) -> Weights:
    """Initialize weights with a zero output layer, so initial predictions ignore the context."""
    rng = np.random.default_rng(seed)
    input_size = 2 * radius * embedding_size
    std_devs = np.repeat([0.1, 0.5], [NUM_CODES + 1, DIGIT_RADICES[0] + 1])[:, None]
    params = Weights(
        embedding=rng.normal(0, std_devs, (len(std_devs), embedding_size)),
        hidden=rng.normal(0, input_size**-0.5, (input_size, hidden_size)),
        hidden_bias=np.zeros(hidden_size),
        output=np.zeros((sum(DIGIT_RADICES), hidden_size)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def log_probabilities(
    weights: Weights, tree: list[Digit], sequences: np.ndarray
) -> np.ndarray:
    """Return each target code's log-probability given its context, or 0 for boundary padding."""
    _, hidden, targets = _read(weights, sequences)
    probabilities = np.ones(len(targets))
    for prediction in _predict(weights, tree, hidden, targets):
        probabilities *= prediction.odds.take(prediction.chosen)
        probabilities /= prediction.totals
    return np.log(probabilities) * (targets != BOUNDARY_CODE)


def gradient(
    weights: Weights, tree: list[Digit], sequences: np.ndarray
) -> tuple[np.ndarray, Weights]:
    """Return the embedding rows used and the gradient of the negative :func:`log_probabilities`."""
    inputs, hidden, targets = _read(weights, sequences)
    is_word = (targets != BOUNDARY_CODE).astype(hidden.dtype)
    output_grad = np.empty_like(weights.output)
    hidden_grad = np.zeros_like(hidden)
    for digit, prediction in zip(
        tree, _predict(weights, tree, hidden, targets), strict=True
    ):
        logit_grad = prediction.odds
        logit_grad *= (is_word / prediction.totals)[:, None]
        logit_grad.ravel()[prediction.chosen] -= is_word
        logit_grad /= prediction.bases
        output_grad[digit.outputs] = logit_grad.T @ prediction.seen
        hidden_grad += logit_grad @ weights.output[digit.outputs] * prediction.signs
    hidden_grad *= hidden > 0

    dim = weights.embedding.shape[1]
    slices = _context_slices(sequences, weights.radius)
    embedded_grad = np.zeros((*sequences.shape, dim), hidden.dtype)
    for cols, matrix in zip(
        slices, weights.hidden.reshape(len(slices), dim, -1), strict=True
    ):
        embedded_grad[:, cols] += (hidden_grad @ matrix.T).reshape(
            len(sequences), -1, dim
        )
    codes, code_grads = _sum_by_row(sequences.ravel(), embedded_grad.reshape(-1, dim).T)
    suffix_rows, suffix_grads = _sum_by_row(_suffix_embedding_rows(codes), code_grads)
    return np.concatenate([codes, suffix_rows]), Weights(
        embedding=np.hstack([code_grads, suffix_grads]).T.astype(
            hidden.dtype, order="C"
        ),
        hidden=inputs.T @ hidden_grad,
        hidden_bias=is_word @ hidden_grad,
        output=output_grad,
    )


def _sum_by_row(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding ``rows`` and each column's sums per row, without sorting."""
    lookup = np.empty(NUM_CODES + DIGIT_RADICES[0] + 2, np.intp)
    indices = np.arange(len(rows))
    lookup[rows] = indices
    distinct = rows[lookup[rows] == indices]
    lookup[distinct] = indices[: len(distinct)]
    group_ids = lookup[rows]
    return distinct, np.array([np.bincount(group_ids, column) for column in columns])


def _suffix_embedding_rows(codes: np.ndarray) -> np.ndarray:
    return BOUNDARY_CODE + 1 + codes // CODES_PER_ENDING


def _context_slices(sequences: np.ndarray, radius: int) -> list[slice]:
    """Return one column slice per context offset, covering all target words in a sequence."""
    length = sequences.shape[1] - 2 * radius
    return [
        slice(start, start + length)
        for start in range(2 * radius + 1)
        if start != radius
    ]


def _read(
    weights: Weights, sequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    embedding = weights.embedding
    radius = weights.radius
    embedded = embedding.take(sequences, axis=0) + embedding.take(
        _suffix_embedding_rows(sequences), axis=0
    )
    inputs = np.concatenate(
        [embedded[:, cols] for cols in _context_slices(sequences, radius)], axis=2
    )
    inputs = inputs.reshape(-1, len(weights.hidden))
    hidden = np.maximum(inputs @ weights.hidden + weights.hidden_bias, 0)
    return inputs, hidden, sequences[:, radius:-radius].ravel()


def _predict(
    weights: Weights, tree: list[Digit], hidden: np.ndarray, targets: np.ndarray
) -> Iterator[_DigitPrediction]:
    codes = targets % NUM_CODES
    prefixes = np.zeros(1, np.intp)
    rows = np.arange(len(targets))
    for digit in tree:
        radix = digit.priors.shape[1]
        next_prefixes = codes // digit.unit
        signs = digit.signs.take(prefixes, axis=0)
        signed_hidden = hidden * signs
        bases = signed_hidden @ (weights.output[digit.outputs].T / 2**SQUARINGS)
        bases += 1
        scores = bases.clip(LEAST_BASE, GREATEST_BASE, out=bases) * bases
        for _ in range(SQUARINGS - 1):
            scores *= scores
        scores *= digit.priors.take(prefixes, axis=0)
        totals = scores @ np.ones(radix, scores.dtype)
        yield _DigitPrediction(
            signs,
            signed_hidden,
            bases,
            scores,
            totals,
            next_prefixes + (rows - prefixes) * radix,
        )
        prefixes = next_prefixes
