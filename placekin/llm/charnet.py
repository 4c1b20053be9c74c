"""A small character-level convolutional network that classifies a value together with its context."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from placekin.llm.text import sizes_to_offsets

# Vocabulary: ASCII, one symbol for all non-ASCII characters, and a start-of-region marker.
OTHER, BORDER, N_SYMBOLS = 128, 129, 130
N_REGIONS = 3
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 24, 24
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Snippet(NamedTuple):
    """A value and the text on either side of it."""

    before: str
    value: str
    after: str


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CharNet:
    """Character CNN: embedding, convolution, mean and max pooling per region, one hidden layer, logit output.

    Snippets are concatenated instead of padded, so they can have any length.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, rng: np.random.Generator) -> Self:
        """Initialise random weights, giving characters of the same class similar embeddings."""

        def he_normal(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *shape))

        char_classes = [
            char.isdigit() + 2 * char.islower() + 3 * char.isupper()
            for char in map(chr, range(N_SYMBOLS))
        ]
        weights = {
            "embedding": rng.normal(0, 0.6, (4, EMBEDDING))[char_classes]
            + rng.normal(0, 0.4, (N_SYMBOLS, EMBEDDING)),
            "kernel": he_normal(KERNEL * EMBEDDING, FILTERS),
            "kernel_bias": np.zeros(FILTERS),
            "hidden": he_normal(2 * N_REGIONS * FILTERS, HIDDEN) / 2,
            "hidden_bias": np.zeros(HIDDEN),
            "output": he_normal(HIDDEN) / 4,
            "output_bias": np.zeros(1),
        }
        return cls({name: array.astype(np.float32) for name, array in weights.items()})

    @classmethod
    def train(
        cls,
        snippets: Sequence[Snippet],
        labels: np.ndarray,
        n_steps: int,
        seed: int = 0,
    ) -> Self:
        """Minimise the logistic loss using Adam, with a learning rate that decays linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.initial(rng)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(array) for name, array in network.weights.items()}
            for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(snippets), size=BATCH_SIZE)
            step_size = (
                LEARNING_RATE
                * (1 - step / (n_steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                [snippets[index] for index in batch], labels[batch]
            ).items():
                gradient = gradient + WEIGHT_DECAY * network.weights[name]
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                network.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return network

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return one uncalibrated logit per snippet, independent of the rest of the batch."""
        batches = (
            snippets[start : start + BATCH_SIZE]
            for start in range(0, len(snippets), BATCH_SIZE)
        )
        return np.concatenate(
            [
                np.empty(0),
                *(_ForwardPass(self.weights, batch).logits for batch in batches),
            ]
        )

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each weight array."""
        forward = _ForwardPass(self.weights, snippets)
        return forward.backward(
            ((sigmoid(forward.logits) - labels) / len(labels)).astype(
                forward.logits.dtype
            )
        )


class _ForwardPass:
    """A single forward pass that caches the activations needed for backpropagation."""

    def __init__(
        self, weights: dict[str, np.ndarray], snippets: Sequence[Snippet]
    ) -> None:
        regions = [region for snippet in snippets for region in snippet]
        lengths = np.array([len(region) for region in regions])
        code_points = np.frombuffer(
            "".join(regions).encode("utf-32-le", "replace"), np.uint32
        )
        symbols = np.insert(
            np.minimum(code_points, OTHER).astype(np.int64),
            sizes_to_offsets(lengths)[:-1],
            BORDER,
        )
        self.weights, self.sizes = weights, lengths + 1
        offsets = sizes_to_offsets(self.sizes)

        # Convolution windows span regions within a snippet, with replicate padding at the snippet's edges.
        edges = offsets[::N_REGIONS]
        low, high = (
            np.repeat(bound, np.diff(edges))[:, None]
            for bound in (edges[:-1], edges[1:] - 1)
        )
        self.windows = symbols[
            np.clip(
                np.arange(len(symbols))[:, None] + np.arange(KERNEL) - KERNEL // 2,
                low,
                high,
            )
        ]
        self.inputs = (
            weights["embedding"].take(self.windows, axis=0).reshape(len(symbols), -1)
        )
        self.features = np.maximum(
            self.inputs @ weights["kernel"] + weights["kernel_bias"], 0
        )
        self.shares = (1 / self.sizes[:, None]).astype(self.features.dtype)
        self.peaks = np.maximum.reduceat(self.features, offsets[:-1])
        means = np.add.reduceat(self.features, offsets[:-1]) * self.shares
        self.pooled = np.hstack([means, self.peaks]).reshape(len(snippets), -1)
        self.hidden = np.maximum(
            self.pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self.hidden @ weights["output"] + weights["output_bias"]

    def backward(self, grad_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate ``grad_logits`` to the weights. Ties in max pooling split the gradient evenly."""
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (self.hidden > 0)
        grad_mean, grad_max = np.hsplit(
            (grad_hidden @ self.weights["hidden"].T).reshape(len(self.sizes), -1), 2
        )
        is_max = (self.features == np.repeat(self.peaks, self.sizes, axis=0)).astype(
            self.features.dtype
        )
        grad_max = grad_max / np.add.reduceat(is_max, sizes_to_offsets(self.sizes)[:-1])
        grad_mean, grad_max = (
            np.repeat(grad, self.sizes, axis=0)
            for grad in (grad_mean * self.shares, grad_max)
        )
        grad_features = (grad_mean + is_max * grad_max) * (self.features > 0)
        grad_inputs = (grad_features @ self.weights["kernel"].T).reshape(-1, EMBEDDING)
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(self.windows.ravel(), grad, N_SYMBOLS)
                    for grad in grad_inputs.T
                ]
            ),
            "kernel": self.inputs.T @ grad_features,
            "kernel_bias": grad_features.sum(axis=0),
            "hidden": self.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": self.hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out logits into probabilities.

    Labels are smoothed slightly towards 0.5, following Platt (1999), so the fit stays finite when
    the network separates the classes perfectly.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs, coefficients = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients = min(
            (coefficients + newton_step / 2**halvings for halvings in range(8)),
            key=loss,
        )
    return float(coefficients[0]), float(coefficients[1])


def find_recall_threshold(probabilities: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, with an expected recall of at least ``min_recall``.

    ``probabilities`` are the predictions for held-out positives. A new positive falls below the k-th lowest
    of n with probability k / (n + 1), so the threshold is zero if there are too few samples.
    """
    rank = int((1 - min_recall) * (len(probabilities) + 1) + 1e-9)
    return min(0.5, float(np.sort(probabilities)[rank - 1])) if rank else 0.0
