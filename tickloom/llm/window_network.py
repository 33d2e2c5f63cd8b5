"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer, followed by a two-level hierarchical softmax: over classes, then over
the tokens of the target class. This gives exact probabilities at a fraction of the cost of a full softmax.
"""

import math
from itertools import pairwise

import numpy as np

from tickloom.llm.arrays import lengths_to_bounds, parent_indices

REACH, EMBEDDING, HIDDEN = 2, 16, 32
CLASSES = CLASS_SIZE = 96
VOCABULARY_SIZE = CLASSES * CLASS_SIZE
# Pads the context at both ends of a text.
PADDING_ID = VOCABULARY_SIZE

_CONTEXT_OFFSETS = [offset for offset in range(-REACH, REACH + 1) if offset]
_PARAMETER_SHAPES = {
    "embeddings": (VOCABULARY_SIZE + 1, EMBEDDING),
    "hidden_weights": (2 * REACH * EMBEDDING, HIDDEN),
    "hidden_biases": (HIDDEN,),
    # One softmax per class, followed by the softmax over classes. The last row of each holds its biases.
    "outputs": (CLASSES + 1, HIDDEN + 1, CLASS_SIZE),
}
_PARAMETER_BOUNDS = lengths_to_bounds(
    list(map(math.prod, _PARAMETER_SHAPES.values()))
).tolist()
NUM_PARAMETERS = _PARAMETER_BOUNDS[-1]
_EMBEDDING_INDICES = np.arange(_PARAMETER_BOUNDS[1]).reshape(
    _PARAMETER_SHAPES["embeddings"]
)
# Up to this magnitude, exp(logit) neither overflows nor underflows in float32, so max subtraction is unnecessary.
_SAFE_LOGIT = 40.0
# Parameters are updated in chunks of this size so that they stay in the CPU cache.
_UPDATE_SIZE = 1 << 15


def windows(
    tokens: np.ndarray, bounds: np.ndarray, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Build one row per token in ``selection`` (all by default): its context tokens, then the target token."""
    positions = np.arange(len(tokens)) + REACH * (parent_indices(bounds) + 1)
    padded = np.full(len(tokens) + REACH * len(bounds), PADDING_ID, np.uint16)
    padded[positions] = tokens
    positions = positions[selection]
    return np.column_stack(
        [padded.take(positions + offset) for offset in (*_CONTEXT_OFFSETS, 0)]
    )


def _layers(parameters: np.ndarray) -> dict[str, np.ndarray]:
    """Return per-layer views of a flat parameter vector."""
    spans = zip(_PARAMETER_SHAPES.items(), pairwise(_PARAMETER_BOUNDS))
    return {
        name: parameters[start:end].reshape(shape)
        for (name, shape), (start, end) in spans
    }


def initial_parameters(counts: np.ndarray) -> np.ndarray:
    """Initialize embeddings and hidden weights randomly, and output biases to the smoothed unigram distribution."""
    parameters = np.zeros(NUM_PARAMETERS, np.float32)
    rng = np.random.default_rng(0)
    layers = _layers(parameters)
    for name in ("embeddings", "hidden_weights"):
        layers[name][:] = rng.normal(0, 0.15, _PARAMETER_SHAPES[name])
    by_class = (counts + 0.1).reshape(CLASS_SIZE, CLASSES).T
    layers["outputs"][:, -1] = np.log(
        [*by_class / by_class.sum(1, keepdims=True), by_class.sum(1) / by_class.sum()]
    )
    return parameters


class _ForwardPass:
    """Runs the forward pass over a batch of windows, after sorting them by target class.

    ``odds`` has two rows of unnormalized probabilities per window: ``odds[0]`` over the tokens of its class and
    ``odds[1]`` over the classes. ``totals`` holds their sums, and ``truth`` the target indices in flattened ``odds``.
    """

    def __init__(self, parameters: np.ndarray, batch: np.ndarray):
        self.layers = layers = _layers(parameters)
        self.order = np.argsort(batch[:, -1] % CLASSES, kind="stable")
        self.batch = batch.take(self.order, axis=0)
        self.inputs = (
            layers["embeddings"]
            .take(self.batch[:, :-1], axis=0)
            .reshape(len(batch), -1)
        )
        self.hidden = np.tanh(
            self.inputs @ layers["hidden_weights"] + layers["hidden_biases"]
        )
        self.features = np.column_stack(
            [self.hidden, np.ones(len(batch), parameters.dtype)]
        )

        member_ids, class_ids = np.divmod(self.batch[:, -1], CLASSES)
        self.odds = scores = np.empty((2, len(batch), CLASS_SIZE), parameters.dtype)
        spans = enumerate(
            pairwise(np.searchsorted(class_ids, np.arange(CLASSES + 1)).tolist())
        )
        self.classes = [
            (class_id, slice(start, end))
            for class_id, (start, end) in spans
            if end > start
        ]
        # Each class has few windows, so only the matrix multiplications run per class.
        features = self.features
        output_weights = layers["outputs"]
        token_logits = scores[0]
        for class_id, rows in self.classes:
            features[rows].dot(output_weights[class_id], token_logits[rows])
        np.matmul(features, output_weights[CLASSES], out=scores[1])
        if max(scores.max(), -scores.min()) > _SAFE_LOGIT:
            scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        self.totals = scores @ np.ones(CLASS_SIZE, scores.dtype)
        self.truth = np.arange(0, scores.size, CLASS_SIZE).reshape(2, -1) + [
            member_ids,
            class_ids,
        ]


def log_probabilities(parameters: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Return the log-probability of each window's target token given its context."""
    forward = _ForwardPass(parameters, batch)
    result = np.empty(len(batch))
    probabilities = np.maximum(forward.odds.take(forward.truth), 1e-37) / forward.totals
    result[forward.order] = np.log(probabilities).sum(axis=0, dtype=np.float64)
    return result


def gradient(parameters: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood, summed over the batch."""
    forward = _ForwardPass(parameters, batch)
    result = np.zeros(NUM_PARAMETERS, parameters.dtype)
    layers = forward.layers
    grads = _layers(result)
    features = forward.features
    token_errors, class_errors = errors = forward.odds
    errors *= 1 / forward.totals[:, :, None]
    errors.reshape(-1)[forward.truth] -= 1

    weights = layers["outputs"][:, :HIDDEN].transpose(0, 2, 1)
    output_grads = grads["outputs"]
    hidden_grads = np.empty_like(forward.hidden)
    for class_id, rows in forward.classes:
        row_errors = token_errors[rows]
        features[rows].T.dot(row_errors, output_grads[class_id])
        row_errors.dot(weights[class_id], hidden_grads[rows])
    output_grads[CLASSES] = features.T @ class_errors
    hidden_grads += class_errors @ weights[CLASSES]
    hidden_grads *= 1 - forward.hidden**2
    grads["hidden_weights"][:] = forward.inputs.T @ hidden_grads
    grads["hidden_biases"][:] = hidden_grads.sum(axis=0)
    flat_indices = _EMBEDDING_INDICES.take(forward.batch[:, :-1], axis=0)
    np.add.at(
        grads["embeddings"].reshape(-1),
        flat_indices.ravel(),
        (hidden_grads @ layers["hidden_weights"].T).ravel(),
    )
    return result


def adagrad_step(
    parameters: np.ndarray,
    squared_grad_sums: np.ndarray,
    batch: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad step, updating the parameters and their accumulated squared gradients in place."""
    grads = gradient(parameters, batch)
    for start in range(0, NUM_PARAMETERS, _UPDATE_SIZE):
        values, accumulator, updates = (
            array[start : start + _UPDATE_SIZE]
            for array in (parameters, squared_grad_sums, grads)
        )
        scale = np.square(updates)
        accumulator += scale
        updates *= learning_rate
        updates /= np.sqrt(accumulator, out=scale)
        values -= updates
