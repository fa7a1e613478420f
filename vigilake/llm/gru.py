"""A bidirectional GRU for byte-level sequence labeling over batches of windows.

Array axes are ordered as time step, gate, direction, window and hidden unit, omitting any that do
not apply. The gates are reset, update and candidate. The backward direction processes each window
in reverse.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_VOCAB_SIZE = PAD + 1
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTION_OFFSETS = np.array([[0], [_VOCAB_SIZE]])


class Network(NamedTuple):
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_network(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialize random weights. `PAD` saturates the update gate to preserve the hidden state."""
    embeddings = rng.normal(0, 0.2, (3, 2 * _VOCAB_SIZE, hidden_size))
    embeddings[_UPDATE] += 0.7
    embeddings[_UPDATE, PAD::_VOCAB_SIZE] = 100
    recurrent = rng.normal(
        0, 0.3 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_classes, hidden_size))
    return Network(
        *map(np.float32, (embeddings, recurrent, output, np.zeros((n_classes, 1))))
    )


def predict_proba(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by `[step, class, window]` for `tokens[step, window]`."""
    return _output_probabilities(
        network, (step.state for step in _unroll(network, tokens))
    )


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
    gates, hidden_proj, states = map(np.stack, zip(*_unroll(network, tokens)))
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    loss_mask = (tokens != PAD)[:, None]
    grad_logits = _output_probabilities(network, states)
    grad_logits -= labels[:, None] == np.arange(grad_logits.shape[1])[:, None]
    grad_logits *= loss_mask / np.float32(max(loss_mask.sum(), 1))
    grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
    grad_from_output = grad_direction_logits.mT @ network.output

    reset, update, candidate = gates.swapaxes(0, 1)
    grad_gates = np.empty_like(gates)
    grad_gates[:, _CANDIDATE] = (1 - update) * (1 - candidate**2)
    grad_gates[:, _UPDATE] = (prev_states - candidate) * 2 * update * (1 - update)
    grad_gates[:, _RESET] = (
        grad_gates[:, _CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
    )
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[0])
    for step in reversed(range(len(tokens))):
        grad_state += grad_from_output[step]
        grad_gates[step] *= grad_state
        grad_hidden_proj = grad_gates[step].copy()
        grad_hidden_proj[_CANDIDATE] *= reset[step]
        grad_recurrent += prev_states[step].mT @ grad_hidden_proj
        grad_state = grad_state * update[step] + (
            grad_hidden_proj @ network.recurrent.mT
        ).sum(axis=0)

    indices = _embedding_indices(tokens).ravel()
    grad_per_unit = grad_gates.transpose(1, 4, 0, 2, 3).reshape(-1, len(indices))
    grad_embeddings = np.float32(
        [np.bincount(indices, grad, 2 * _VOCAB_SIZE) for grad in grad_per_unit]
    )
    return Network(
        grad_embeddings.reshape(3, -1, 2 * _VOCAB_SIZE).mT,
        grad_recurrent,
        (grad_direction_logits @ states).sum(axis=0),
        grad_logits.sum(axis=(0, 2))[:, None],
    )


def _embedding_indices(tokens: np.ndarray) -> np.ndarray:
    return np.stack([tokens, tokens[::-1]], axis=1) + _DIRECTION_OFFSETS


def _unroll(network: Network, tokens: np.ndarray) -> Iterator[_Step]:
    """Unroll both directions. Gates use (1 + tanh) / 2, the fastest sigmoid in NumPy."""
    state = np.zeros(
        (2, tokens.shape[1], network.inputs.shape[-1]), network.inputs.dtype
    )
    for indices in _embedding_indices(tokens):
        gates = network.inputs.take(indices, axis=1, mode="clip")
        hidden_proj = state @ network.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _Step(gates, hidden_proj[_CANDIDATE], state)


def _output_probabilities(network: Network, states: Iterable[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack([network.output @ state.mT for state in states])
    scores = direction_logits[:, 0] + direction_logits[::-1, 1]
    scores += network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
