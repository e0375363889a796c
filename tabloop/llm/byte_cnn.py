"""A small CNN classifier for byte windows (Kim, 2014), implemented in NumPy.

The model consists of a byte embedding, convolutions with several kernel widths, global max pooling,
and a softmax output layer. All kernel widths share one matrix multiplication: narrower kernels are
padded to the maximum width, with their trailing weights fixed at zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING_ID = 256
EMBEDDING_SIZE = 8
KERNEL_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 12
BATCH_WINDOWS = 128
WINDOWS_PER_BUFFER = 16
LEARNING_RATE = 0.02
# Default decay rates (beta1, beta2) from the Adam paper.
MOMENTUM, SMOOTHING = 0.9, 0.999


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _kernel_mask() -> np.ndarray:
    kernel_positions = np.repeat(np.arange(max(KERNEL_WIDTHS)), EMBEDDING_SIZE)
    return kernel_positions[:, None] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


def init_weights(n_classes: int, rng: np.random.Generator) -> Weights:
    mask = _kernel_mask()
    embedding = rng.normal(size=(PADDING_ID + 1, EMBEDDING_SIZE))
    embedding[PADDING_ID] = 0
    filters = mask * rng.normal(size=mask.shape) / np.sqrt(mask.sum(axis=0))
    output = rng.normal(size=(mask.shape[1], n_classes)) / mask.shape[1]
    arrays = embedding, filters, np.zeros(mask.shape[1]), output, np.zeros(n_classes)
    return Weights(*(array.astype(np.float32) for array in arrays))


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    return np.pad(
        windows, [(0, 0), (0, max(KERNEL_WIDTHS) - 1)], constant_values=PADDING_ID
    )


def _convolve(weights: Weights, windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield feature maps of shape (position, window, filter), one small chunk of windows at a time.

    Each result is overwritten by the next, because buffers are reused to keep them in the CPU cache.
    """
    # Warm up the BLAS workspace. BLAS prefetches past the end of small operands; if no larger matmul has touched
    # that memory yet, every prefetch misses the page table and the matmuls below take five times as long.
    np.ones((128, 128), np.float32) @ np.ones((128, 128), np.float32)
    padded = _pad_windows(windows)
    length = windows.shape[1]
    patches, feature_maps = (
        np.zeros((length, WINDOWS_PER_BUFFER, n), weights.filters.dtype)
        for n in weights.filters.shape
    )
    embedded = np.zeros(
        (WINDOWS_PER_BUFFER, padded.shape[1], EMBEDDING_SIZE), weights.filters.dtype
    )
    patch_view = sliding_window_view(
        embedded.reshape(WINDOWS_PER_BUFFER, -1), len(weights.filters), axis=1
    )
    for start in range(0, len(padded), WINDOWS_PER_BUFFER):
        chunk = padded[start : start + WINDOWS_PER_BUFFER]
        weights.embedding.take(chunk, axis=0, out=embedded[: len(chunk)], mode="clip")
        patches[:] = patch_view[:, ::EMBEDDING_SIZE].swapaxes(0, 1)
        np.matmul(
            patches.reshape(-1, patches.shape[2]),
            weights.filters,
            out=feature_maps.reshape(-1, feature_maps.shape[2]),
        )
        yield feature_maps[:, : len(chunk)]


def _classify(
    weights: Weights, max_activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(max_activations + weights.filter_bias, 0)
    logits = pooled @ weights.output + weights.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities for each row of byte values, where ``PADDING_ID`` marks padding."""
    return _classify(
        weights,
        np.concatenate([chunk.max(axis=0) for chunk in _convolve(weights, windows)]),
    )[1]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. Max pooling routes them only to each filter's argmax."""
    pooled_chunks = [
        (chunk.max(axis=0), chunk.argmax(axis=0))
        for chunk in _convolve(weights, windows)
    ]
    max_activations, max_indices = map(np.concatenate, zip(*pooled_chunks))
    pooled, d_logits = _classify(weights, max_activations)
    rows = np.arange(len(windows))
    d_logits[rows, labels] -= 1
    d_logits /= len(windows)
    d_pooled = (d_logits @ weights.output.T) * (pooled > 0)

    patch_bytes = _pad_windows(windows)[
        rows[:, None, None], max_indices[:, :, None] + np.arange(max(KERNEL_WIDTHS))
    ].ravel()
    d_filters = (
        np.einsum(
            "wft,wf->tf",
            weights.embedding[patch_bytes].reshape(*max_indices.shape, -1),
            d_pooled,
        )
        * _kernel_mask()
    )
    d_patches = (d_pooled[:, :, None] * weights.filters.T).reshape(-1, EMBEDDING_SIZE)
    d_embedding = np.column_stack(
        [np.bincount(patch_bytes, column, PADDING_ID + 1) for column in d_patches.T]
    )
    d_embedding[PADDING_ID] = 0
    return Weights(
        d_embedding,
        d_filters,
        d_pooled.sum(axis=0),
        pooled.T @ d_logits,
        d_logits.sum(axis=0),
    )


def train(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, n_steps: int, seed: int
) -> Weights:
    """Train with Adam and linear learning rate decay.

    About half of the windows in each batch are randomly truncated so the model generalizes to short texts.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(n_classes, rng)
    length = windows.shape[1]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        indices = rng.integers(len(windows), size=BATCH_WINDOWS)
        max_lengths = rng.integers(
            max(KERNEL_WIDTHS), 2 * length + max(KERNEL_WIDTHS), size=(BATCH_WINDOWS, 1)
        )
        batch = np.where(np.arange(length) < max_lengths, windows[indices], PADDING_ID)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - SMOOTHING**step)
            / (1 - MOMENTUM**step)
        )
        for param, gradient, m, v in zip(
            weights,
            compute_gradients(weights, batch, labels[indices]),
            first_moments,
            second_moments,
        ):
            m += (1 - MOMENTUM) * (gradient - m)
            v += (1 - SMOOTHING) * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
