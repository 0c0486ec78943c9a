"""A small byte-level CNN with multiple filter widths, max pooling and a softmax output."""

from dataclasses import dataclass

import numpy as np

from placekin.llm.arrays import concat_ranges
from placekin.llm.texts import Texts

WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)
# Padding token for positions past the end of a window's text; its weights stay zero.
PADDING = 256

# Keep inference batches small enough for their activations to fit in the CPU cache.
BATCH_WINDOWS = 16
TRAINING_WINDOWS = 96
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class ByteNetwork:
    """A convolutional text classifier over one-hot encoded bytes.

    With one-hot inputs, a convolution is a sum of rows `filters[tap, byte]`, one per tap. Narrow
    filters are zero-padded at their later taps, which lets all widths share the lookups.
    """

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: Texts) -> np.ndarray:
        """Return class probabilities per text, averaged over windows and weighted by byte count."""
        counts = -(-texts.sizes // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = texts.bounds[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )
        sizes = np.minimum(texts.bounds[text_indices + 1] - starts, WINDOW_BYTES)
        pooled = np.empty((len(starts), len(self.weights)), np.float32)
        for batch_start in range(0, len(starts), BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + BATCH_WINDOWS)
            pooled[batch] = self.convolve(
                _build_windows(texts, starts[batch], sizes[batch])
            ).max(0)
        totals = np.zeros((len(texts), len(self.bias)))
        np.add.at(totals, text_indices, self.softmax(pooled) * sizes[:, None])
        return np.minimum(totals / np.maximum(texts.sizes, 1)[:, None], 1.0)

    def convolve(self, windows: np.ndarray) -> np.ndarray:
        """Compute (position, window, filter) activations from (position, window) token ids."""
        activations = self.filters[0].take(windows[:WINDOW_BYTES], axis=0)
        for tap in range(1, len(self.filters)):
            activations += self.filters[tap].take(
                windows[tap : tap + WINDOW_BYTES], axis=0
            )
        return activations

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        """Compute class probabilities from the pooled activations of each window."""
        logits = np.maximum(pooled, 0).astype(np.float64) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy with respect to filters, weights and bias."""
        activations = self.convolve(windows)
        max_positions = activations.argmax(0)
        pooled = activations.max(0)
        grad_logits = self.softmax(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights.T) * (pooled > 0)
        grad_filters = np.zeros(self.filters.shape)
        for tap, grad_tap in enumerate(grad_filters):
            token_ids = windows[max_positions + tap, np.arange(len(labels))[:, None]]
            np.add.at(grad_tap, (token_ids, np.arange(len(self.weights))), grad_pooled)
        return [grad_filters, np.maximum(pooled, 0).T @ grad_logits, grad_logits.sum(0)]


def train_network(
    texts: Texts,
    labels: np.ndarray,
    num_classes: int,
    filters_per_width: int,
    steps: int,
) -> ByteNetwork:
    """Train with Adam on random windows of non-empty texts, truncating some to mimic short text."""
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = np.zeros((widths.max(), PADDING + 1, len(widths)), bool)
    filter_mask[:, :PADDING] = np.arange(widths.max())[:, None, None] < widths
    parameters = [
        (rng.normal(0, 0.1, filter_mask.shape) * filter_mask).astype(np.float32),
        rng.normal(0, 0.1, (len(widths), num_classes)),
        np.zeros(num_classes),
    ]
    network = ByteNetwork(*parameters)
    exp_avgs, exp_avg_sqs = (
        [np.zeros(param.shape) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(texts), size=TRAINING_WINDOWS)
        max_sizes = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, TRAINING_WINDOWS), WINDOW_BYTES
        )
        sizes = np.minimum(texts.sizes[text_indices], max_sizes)
        starts = texts.bounds[text_indices] + rng.integers(
            texts.sizes[text_indices] - sizes + 1
        )
        gradients = network.gradients(
            _build_windows(texts, starts, sizes), labels[text_indices]
        )
        gradients[0] *= filter_mask
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            parameters, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network


def _build_windows(texts: Texts, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build (position, window) token ids, padded so the widest filter fits at every position."""
    offsets = np.arange(WINDOW_BYTES + max(FILTER_WIDTHS) - 1)[:, None]
    token_ids = np.frombuffer(texts.data, np.uint8).take(starts + offsets, mode="clip")
    return np.where(offsets < sizes, token_ids, np.intp(PADDING))
