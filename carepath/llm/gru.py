"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Windows of word vectors go in, one logit per window comes out.  All arrays are
float32; the first axis of hidden states is time, the second the window.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(inputs: int, hidden: int, random: np.random.Generator) -> Parameters:
    def normal(*shape: int) -> np.ndarray:
        return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype("float32")

    made = {"attend": normal(2 * hidden, hidden), "focus": normal(hidden), "out": normal(2 * hidden),
            "bias": np.zeros(1, "float32")}
    for way in ("ahead", "back"):
        made |= {f"{way}_in": normal(inputs, 3 * hidden), f"{way}_own": normal(hidden, 3 * hidden),
                 f"{way}_bias": np.zeros(3 * hidden, "float32")}
    return made


def _run(p: Parameters, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
    """Hidden states of one direction for projected inputs (time, window, 3 hidden)."""
    own, size = p[f"{way}_own"], p[f"{way}_own"].shape[0]
    state, states = np.zeros((x.shape[1], size), "float32"), np.empty((*x.shape[:2], size), "float32")
    for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
        past = state @ own
        gates = _sigmoid(x[t, :, :2 * size] + past[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[t, :, 2 * size:] + reset * past[:, 2 * size:])
        if keep is not None:
            keep.append((t, state, past[:, 2 * size:], update, reset, new))
        state = states[t] = new + update * (state - new)
    return states


def logits(p: Parameters, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """One logit per window.  ``x`` is (time, window, inputs); ``there`` marks words, not padding."""
    steps: dict[str, list | None] = {way: None if keep is None else [] for way in ("ahead", "back")}
    states = np.concatenate([_run(p, way, x @ p[f"{way}_in"] + p[f"{way}_bias"], steps[way]) for way in steps], 2)
    hints = np.tanh(states @ p["attend"])
    weight = np.where(there, hints @ p["focus"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    if keep is not None:
        keep |= {"steps": steps, "states": states, "hints": hints, "weight": weight, "pooled": pooled, "x": x}
    return pooled @ p["out"] + p["bias"]


def gradients(p: Parameters, keep: dict, error: np.ndarray) -> tuple[Parameters, np.ndarray]:
    """Gradients of all parameters and of the inputs, given those of the logits."""
    states, weight, hints, x = keep["states"], keep["weight"], keep["hints"], keep["x"]
    got = {"out": keep["pooled"].T @ error, "bias": error.sum(keepdims=True)}
    pooled = error[:, None] * p["out"]
    of_weight = (states * pooled).sum(2)
    score = weight * (of_weight - (weight * of_weight).sum(0))
    got["focus"] = np.einsum("tbh,tb->h", hints, score)
    hint = score[:, :, None] * p["focus"] * (1 - hints ** 2)
    got["attend"] = np.einsum("tbs,tbh->sh", states, hint)
    of_states = weight[:, :, None] * pooled + hint @ p["attend"].T
    of_x, size = np.zeros_like(x), p["ahead_own"].shape[0]
    for k, way in enumerate(("ahead", "back")):
        own, after = p[f"{way}_own"], np.zeros((x.shape[1], size), "float32")
        of_own, of_input = np.zeros_like(own), np.zeros((*x.shape[:2], 3 * size), "float32")
        for t, before, past_new, update, reset, new in reversed(keep["steps"][way]):
            state = after + of_states[t, :, k * size:(k + 1) * size]
            of_new = state * (1 - update) * (1 - new ** 2)
            of_update = state * (before - new) * update * (1 - update)
            of_reset = of_new * past_new * reset * (1 - reset)
            of_past = np.concatenate((of_update, of_reset, of_new * reset), 1)
            of_input[t] = np.concatenate((of_update, of_reset, of_new), 1)
            of_own += before.T @ of_past
            after = state * update + of_past @ own.T
        got |= {f"{way}_own": of_own, f"{way}_in": np.einsum("tbi,tbh->ih", x, of_input),
                f"{way}_bias": of_input.sum((0, 1))}
        of_x += of_input @ p[f"{way}_in"].T
    return got, of_x


class Adam:
    """Adaptive steps for a set of arrays, updated in place."""

    def __init__(self, rate: float):
        self.rate, self.seen = rate, {}

    def step(self, arrays: Parameters, changes: Parameters) -> None:
        for name, change in changes.items():
            mean, square, n = self.seen.get(name) or (np.zeros_like(change), np.zeros_like(change), 0)
            mean, square, n = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change ** 2, n + 1
            self.seen[name] = mean, square, n
            arrays[name] -= self.rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-6)
