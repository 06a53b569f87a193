"""A byte-level bidirectional GRU for sequence labelling, implemented in NumPy.

Arrays are laid out as (step, gate, direction, batch, unit). Each batch entry (lane) is one text segment. The
second direction reads it in reverse, so each step advances the whole batch in both directions at once.
"""

import numpy as np

from hourlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from hourlake.llm.training import Weights

PADDING_ID = 256
_VOCAB_SIZE = 257
_RESET, _UPDATE, _CANDIDATE = range(3)
# Inference batch size: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_LANES = 768


def init_weights(hidden_size: int, classes: int, rng: np.random.Generator) -> Weights:
    weights = {
        "inputs": rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        ),
        "outputs": rng.normal(0, 0.1, (2, classes, hidden_size)),
        "bias": np.zeros((classes, 1)),
    }
    # Bias the update gate so that initial memory timescales range from one to about twenty steps.
    weights["inputs"][_UPDATE] += np.linspace(0, 3, hidden_size)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def segments(texts: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of `width` bytes and return them with each text's row offset."""
    counts = -(-texts.lengths // width)
    row_offsets = lengths_to_offsets(counts)
    lengths = np.minimum(
        np.repeat(texts.lengths, counts)
        - width * concat_ranges(np.zeros_like(counts), counts),
        width,
    )
    symbols = np.full((row_offsets[-1], width), PADDING_ID, np.int16)
    symbols[np.arange(width) < lengths[:, None]] = texts.values
    return symbols, row_offsets


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return input embedding indices with shape (step, direction, batch)."""
    return np.stack([symbols.T, symbols.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _forward_pass(
    weights: Weights, rows: np.ndarray, trace: list | None = None
) -> np.ndarray:
    """Return the initial and per-step hidden states. If given, `trace` collects activations for backpropagation."""
    embeddings = weights["inputs"].copy()
    recurrent = weights["recurrent"].copy()
    # Saturate the update gate so padding preserves the state. Halve the gate weights to compute sigmoid via tanh.
    embeddings[_UPDATE, PADDING_ID::_VOCAB_SIZE] = 100
    embeddings[:_CANDIDATE] *= 0.5
    recurrent[:_CANDIDATE] *= 0.5
    states = np.zeros(
        (len(rows) + 1, *rows.shape[1:], embeddings.shape[-1]), embeddings.dtype
    )
    for step, step_rows in enumerate(rows):
        gates = embeddings.take(step_rows, axis=1)
        hidden_proj = states[step] @ recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        state = states[step + 1]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += np.multiply(gates[_RESET], hidden_proj[_CANDIDATE], out=state)
        np.tanh(candidate, out=candidate)
        np.subtract(states[step], candidate, out=state)
        state *= gates[_UPDATE]
        state += candidate
        if trace is not None:
            trace.append((gates, hidden_proj[_CANDIDATE]))
    return states


def _classify_states(
    weights: Weights, states: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return class probabilities with shape (step, class, batch), zeroed at padded positions."""
    forward = states[1:, 0].swapaxes(1, 2)
    backward = states[:0:-1, 1].swapaxes(1, 2)
    scores = weights["outputs"][0] @ forward
    scores += weights["outputs"][1] @ backward
    scores += weights["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (symbols.T != PADDING_ID)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def position_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Predict class probabilities for every segment position, with shape (step, class, batch)."""
    return _classify_states(
        weights, _forward_pass(weights, _bidirectional_indices(symbols)), symbols
    )


def pooled_probabilities(weights: Weights, texts: Ragged, width: int) -> np.ndarray:
    """Mean-pool class probabilities over each text's bytes. Empty texts yield zeros."""
    symbols, row_offsets = segments(texts, width)
    sums = np.zeros((len(symbols) + 1, len(weights["bias"])))
    for start in range(0, len(symbols), _LANES):
        probabilities = position_probabilities(weights, symbols[start : start + _LANES])
        sums[start + 1 : start + 1 + _LANES] = probabilities.sum(axis=0).T
    return (
        np.diff(sums.cumsum(axis=0)[row_offsets], axis=0)
        / np.maximum(texts.lengths, 1)[:, None]
    )


def gradient(weights: Weights, symbols: np.ndarray, classes: np.ndarray) -> Weights:
    """Compute the gradient of the mean per-position cross-entropy using backpropagation through time."""
    rows, trace = _bidirectional_indices(symbols), []
    states = _forward_pass(weights, rows, trace)
    valid_mask = symbols.T != PADDING_ID
    grad_logits = _classify_states(weights, states, symbols)
    grad_logits[:, classes, np.arange(len(classes))] -= valid_mask
    grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1) / int(
        valid_mask.sum()
    )
    grad_outputs = grad_logits.swapaxes(2, 3) @ weights["outputs"]

    grad_inputs = np.empty((len(rows), 3, *states.shape[1:]), states.dtype)
    grad_hidden_proj = np.empty_like(grad_inputs)
    recurrent_t = weights["recurrent"].swapaxes(2, 3).copy()
    grad_state = 0
    for step in reversed(range(len(rows))):
        (reset, update, candidate), hidden_proj = trace[step]
        grad_state = grad_state + grad_outputs[step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_inputs[step, _RESET] = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_inputs[step, _UPDATE] = (
            grad_state * (states[step] - candidate) * update * (1 - update)
        )
        grad_inputs[step, _CANDIDATE] = grad_candidate
        grad_hidden_proj[step] = grad_inputs[step]
        grad_hidden_proj[step, _CANDIDATE] *= reset
        grad_state = grad_state * update + (grad_hidden_proj[step] @ recurrent_t).sum(
            axis=0
        )

    hidden_size = states.shape[-1]
    indices = (rows[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    grad_emb = [
        np.bincount(
            indices, grad_inputs[:, gate].ravel(), 2 * _VOCAB_SIZE * hidden_size
        )
        for gate in range(3)
    ]
    return {
        "inputs": np.reshape(grad_emb, weights["inputs"].shape).astype(states.dtype),
        "recurrent": (states[:-1, None].swapaxes(3, 4) @ grad_hidden_proj).sum(axis=0),
        "outputs": (grad_logits @ states[1:]).sum(axis=0),
        "bias": grad_logits[:, 0].sum(axis=(0, 2))[:, None],
    }
