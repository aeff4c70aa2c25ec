"""A small bidirectional gated recurrent network with attention pooling, in numpy.

The network reads windows of word features and gives one logit per window.
Parameters are a dict of arrays, so a trained network travels to the tasks
like any other small value.
"""

from __future__ import annotations

import numpy as np

HIDDEN, ATTENTION = 8, 8
DIRECTIONS = ("forth", "back")


def new_network(features: int, seed: int = 3) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed).standard_normal
    net = {"attend": draw((2 * HIDDEN, ATTENTION)) * 0.3, "weigh": draw(ATTENTION) * 0.3,
           "out": draw(2 * HIDDEN) * 0.3, "bias": np.zeros(1)}
    for d in DIRECTIONS:
        net |= {f"in_{d}": draw((features, 3 * HIDDEN)) * 0.5, f"shift_{d}": np.zeros(3 * HIDDEN),
                f"state_{d}": draw((HIDDEN, 3 * HIDDEN)) * 0.3}
    return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(direction: str, length: int) -> range:
    return range(length) if direction == "forth" else range(length - 1, -1, -1)


def _run(entry, there: np.ndarray, state: np.ndarray, direction: str, trace: list | None = None) -> np.ndarray:
    """Hidden states of one direction; ``entry(t)`` gives the input's share of the gates at step ``t``."""
    count, length = there.shape
    h = np.zeros((count, HIDDEN), state.dtype)
    out = np.empty((length, count, HIDDEN), state.dtype)
    for t in _steps(direction, length):
        own, past = entry(t), h @ state
        gates = _sigmoid(own[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
        mask = there[:, t, None]
        if trace is not None:
            trace.append((t, h, keep, reset, new, past[:, 2 * HIDDEN:], mask))
        h = np.where(mask, new + keep * (h - new), h)
        out[t] = h
    return out


def _pool(net: dict, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    hidden = np.tanh(states @ net["attend"])
    weights = np.where(there.T, hidden @ net["weigh"], -1e9)
    weights = np.exp(weights - weights.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = (weights[:, :, None] * states).sum(axis=0)
    return hidden, weights, pooled, pooled @ net["out"] + net["bias"][0]


def window_logits(net: dict, features: np.ndarray, codes: np.ndarray, there: np.ndarray, rows: int = 4096) -> np.ndarray:
    """The logit of each window: ``codes`` index the rows of ``features``, ``there`` marks filled places."""
    entries = {d: features @ net[f"in_{d}"] + net[f"shift_{d}"] for d in DIRECTIONS}
    out = np.empty(len(codes), features.dtype)
    for start in range(0, len(codes), rows):
        part, filled = codes[start:start + rows], there[start:start + rows]
        states = np.concatenate([_run(lambda t, d=d: entries[d][part[:, t]], filled, net[f"state_{d}"], d)
                                 for d in DIRECTIONS], axis=2)
        out[start:start + rows] = _pool(net, states, filled)[3]
    return out


def _gradients(net: dict, inputs: np.ndarray, there: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    traces = {d: [] for d in DIRECTIONS}
    states = np.concatenate([
        _run(lambda t, d=d: inputs[:, t] @ net[f"in_{d}"] + net[f"shift_{d}"], there, net[f"state_{d}"], d, traces[d])
        for d in DIRECTIONS], axis=2)
    hidden, attention, pooled, logits = _pool(net, states, there)
    error = (_sigmoid(logits) - labels) * weights / weights.sum()
    grads = {"out": pooled.T @ error, "bias": np.array([error.sum()])}
    to_pooled = error[:, None] * net["out"]
    to_weight = (states * to_pooled).sum(axis=2)
    to_score = attention * (to_weight - (attention * to_weight).sum(axis=0))
    to_hidden = to_score[:, :, None] * net["weigh"] * (1 - hidden ** 2)
    grads["weigh"] = np.einsum("tba,tb->a", hidden, to_score)
    grads["attend"] = np.einsum("tbh,tba->ha", states, to_hidden)
    to_states = attention[:, :, None] * to_pooled + to_hidden @ net["attend"].T
    for side, d in enumerate(DIRECTIONS):
        grads |= {f"{k}_{d}": np.zeros_like(net[f"{k}_{d}"]) for k in ("in", "shift", "state")}
        carried = np.zeros((len(labels), HIDDEN))
        for t, before, keep, reset, new, past, mask in reversed(traces[d]):
            full = carried + to_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
            step = np.where(mask, full, 0)
            to_new = step * (1 - keep) * (1 - new ** 2)
            to_keep = step * (before - new) * keep * (1 - keep)
            to_reset = to_new * past * reset * (1 - reset)
            own = np.concatenate([to_keep, to_reset, to_new], axis=1)
            recurrent = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
            grads[f"in_{d}"] += inputs[:, t].T @ own
            grads[f"shift_{d}"] += own.sum(axis=0)
            grads[f"state_{d}"] += before.T @ recurrent
            carried = np.where(mask, step * keep + recurrent @ net[f"state_{d}"].T, full)
    return grads


def train(net: dict, inputs: np.ndarray, there: np.ndarray, labels: np.ndarray, weights: np.ndarray,
          epochs: int = 12, batch: int = 256, rate: float = 0.01, seed: int = 4) -> dict[str, np.ndarray]:
    """The network after training on labelled windows (cross-entropy, Adam steps)."""
    rng = np.random.default_rng(seed)
    net = {k: v.copy() for k, v in net.items()}
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            step += 1
            for k, g in _gradients(net, inputs[rows], there[rows], labels[rows], weights[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return net
