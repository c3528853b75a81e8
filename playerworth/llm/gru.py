"""A bidirectional GRU with attention pooling in NumPy: one logit per sequence, and its gradients."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Random weights. The first axis of a recurrent weight is the direction; its gates are reset, update, candidate."""

    def scaled(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled(2, 3 * hidden, inputs),
        "state": scaled(2, 3 * hidden, hidden),
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "key": scaled(hidden, 2 * hidden),
        "query": scaled(hidden),
        "output": scaled(2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def run_network(
    weights: Weights, inputs: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """The logit of each sequence, and a function from the loss's gradient at the logits to that at weights and inputs.

    `inputs` is (steps, sequences, features). `present` is (steps, sequences) and false on padding, which neither
    changes the state nor gets attention. Every sequence needs at least one step.
    """
    steps, count, _ = inputs.shape
    hidden = weights["state"].shape[-1]
    # Both directions run side by side, with the sequences along the last axis so that each gate is contiguous.
    fed = np.stack([inputs, inputs[::-1]], axis=1)
    active = np.stack([present, present[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((steps + 1, 2, hidden, count), inputs.dtype)
    history = []
    for step in range(steps):
        given = weights["input"] @ fed[step].mT + weights["gate_bias"]
        carried = weights["state"] @ states[step]
        gates = sigmoid(given[:, :-hidden] + carried[:, :-hidden])
        reset, update = gates[:, :hidden], gates[:, hidden:] * active[step]
        recalled = reset * carried[:, -hidden:]
        candidate = np.tanh(given[:, -hidden:] + recalled)
        states[step + 1] = states[step] + update * (candidate - states[step])
        history.append((reset, update, recalled, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ outputs)
    energies = np.where(present, weights["query"] @ keys, -np.inf)
    attention = np.exp(energies - energies.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, outputs)

    def backward(at_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        at_pooled = weights["output"][:, None] * at_logits
        at_energies = attention * np.einsum("hb,thb->tb", at_pooled, outputs - pooled)
        at_keys = at_energies[:, None] * weights["query"][:, None] * (1 - keys**2)
        at_outputs = attention[:, None] * at_pooled + weights["key"].T @ at_keys
        at_states = np.stack(
            [at_outputs[:, :hidden], at_outputs[::-1, hidden:]], axis=1
        )
        at_given, at_carried = np.empty((2, steps, 2, 3 * hidden, count), inputs.dtype)
        at_state = np.zeros_like(states[0])
        for step in reversed(range(steps)):
            reset, update, recalled, candidate = history[step]
            at_state = at_state + at_states[step]
            at_candidate = at_state * update * (1 - candidate**2)
            at_update = at_state * (candidate - states[step]) * update * (1 - update)
            at_reset = at_candidate * recalled * (1 - reset)
            at_given[step] = np.concatenate([at_reset, at_update, at_candidate], axis=1)
            at_carried[step] = np.concatenate(
                [at_reset, at_update, at_candidate * reset], axis=1
            )
            at_state = at_state * (1 - update) + weights["state"].mT @ at_carried[step]
        at_fed = at_given.mT @ weights["input"]
        gradients = {
            "input": (at_given @ fed).sum(axis=0),
            "state": (at_carried @ states[:-1].mT).sum(axis=0),
            "gate_bias": at_given.sum(axis=(0, 3))[..., None],
            "key": (at_keys @ outputs.mT).sum(axis=0),
            "query": np.einsum("tb,thb->h", at_energies, keys),
            "output": pooled @ at_logits,
            "output_bias": at_logits.sum(keepdims=True),
        }
        return gradients, at_fed[:, 0] + at_fed[::-1, 1]

    return weights["output"] @ pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimiser with its usual decay rates, which updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        """Move against the gradients."""
        self._steps += 1
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            spread = np.sqrt(square / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= rate * mean / (1 - 0.9**self._steps) / spread
