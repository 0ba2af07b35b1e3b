"""A character tagger: bidirectional LSTM with CRF transitions, trained in numpy.

Texts are read in windows of equal length. The network gives every character a
score for each tag, and the transitions score neighbouring tags; decoding finds
the best tag sequence of a window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Characters that stand for themselves; all others are read by their class.
OWN_SYMBOLS = "@.+-_()%:/,;=#[]'\" \n"
LOWER, UPPER, DIGIT, LETTER, OTHER, OUTSIDE = range(len(OWN_SYMBOLS), len(OWN_SYMBOLS) + 6)
SYMBOLS = len(OWN_SYMBOLS) + 6
HIDDEN = 16
_SYMBOL_OF = np.full(128, OTHER, np.int64)
_SYMBOL_OF[ord("a") : ord("z") + 1] = LOWER
_SYMBOL_OF[ord("A") : ord("Z") + 1] = UPPER
_SYMBOL_OF[ord("0") : ord("9") + 1] = DIGIT
_SYMBOL_OF[[ord(c) for c in OWN_SYMBOLS]] = range(len(OWN_SYMBOLS))


def symbols(text: str, length: int) -> np.ndarray:
    """Symbol numbers of a text's characters, filled up to ``length``."""
    codes = np.frombuffer(text[:length].encode("utf-32-le", "replace"), np.uint32)
    known = np.where(codes < 128, _SYMBOL_OF[np.minimum(codes, 127)], LETTER)
    return np.pad(known, (0, length - len(known)), constant_values=OUTSIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Tagger:
    """Weights by name: both LSTM directions stacked, output layer, CRF."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        return cls(
            {
                "symbol": small(2, SYMBOLS, 4 * HIDDEN),
                "state": small(2, HIDDEN, 4 * HIDDEN),
                "output": small(2 * HIDDEN, tags),
                "bias": np.zeros(tags, np.float32),
                "transition": np.zeros((tags, tags), np.float32),
            }
        )

    def _states(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states by direction, step and window, with what the gradient needs."""
        w = self.weights
        inputs = np.stack([w["symbol"][0][windows.T], w["symbol"][1][windows.T[::-1]]])
        hidden = cell = np.zeros((2, len(windows), HIDDEN), np.float32)
        states, steps = [], []
        for t in range(inputs.shape[1]):
            gates = inputs[:, t] + hidden @ w["state"]
            keep = _sigmoid(gates[..., : 3 * HIDDEN])
            write, forget, show = np.split(keep, 3, axis=-1)
            value = np.tanh(gates[..., 3 * HIDDEN :])
            before = cell
            cell = forget * cell + write * value
            squashed = np.tanh(cell)
            hidden = show * squashed
            states.append(hidden)
            steps.append((write, forget, show, value, before, squashed))
        return np.stack(states, axis=1), steps

    def _emissions(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate([states[0], states[1][::-1]], axis=-1)
        return features, features @ self.weights["output"] + self.weights["bias"]

    def _chain(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward probabilities of the CRF, normalised at each step."""
        local = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
        move = np.exp(self.weights["transition"])
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum(-1, keepdims=True)
        for t in range(1, len(local)):
            step = (forward[t - 1] @ move) * local[t]
            forward[t] = step / step.sum(-1, keepdims=True)
        for t in range(len(local) - 2, -1, -1):
            step = (backward[t + 1] * local[t + 1]) @ move.T
            backward[t] = step / step.sum(-1, keepdims=True)
        return local, forward, backward

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log-likelihood per window."""
        w, tags = self.weights, tags.T
        states, steps = self._states(windows)
        features, emissions = self._emissions(states)
        local, forward, backward = self._chain(emissions)
        chance = forward * backward
        chance /= chance.sum(-1, keepdims=True)
        one_hot = np.eye(len(w["bias"]), dtype=np.float32)[tags]
        d_emission = (chance - one_hot) / len(windows)
        pair = forward[:-1, :, :, None] * np.exp(w["transition"]) * (local * backward)[1:, :, None, :]
        pair /= pair.sum((-1, -2), keepdims=True)
        seen = np.einsum("tbi,tbj->ij", one_hot[:-1], one_hot[1:])
        flat = d_emission.reshape(-1, d_emission.shape[-1])
        grads = {
            "transition": (pair.sum((0, 1)) - seen) / len(windows),
            "output": features.reshape(len(flat), -1).T @ flat,
            "bias": flat.sum(0),
        }
        d_features = d_emission @ w["output"].T
        d_states = np.stack([d_features[..., :HIDDEN], d_features[::-1, :, HIDDEN:]])
        d_hidden = d_cell = np.zeros_like(states[:, 0])
        all_gates = np.empty((*states.shape[:3], 4 * HIDDEN), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            write, forget, show, value, before, squashed = steps[t]
            d_hidden = d_hidden + d_states[:, t]
            d_cell = d_cell + d_hidden * show * (1 - squashed**2)
            d_gates = all_gates[:, t] = np.concatenate(
                [
                    d_cell * value * write * (1 - write),
                    d_cell * before * forget * (1 - forget),
                    d_hidden * squashed * show * (1 - show),
                    d_cell * write * (1 - value**2),
                ],
                axis=-1,
            )
            d_hidden = d_gates @ w["state"].transpose(0, 2, 1)
            d_cell = d_cell * forget
        by_row = all_gates.reshape(2, -1, 4 * HIDDEN)
        shown = np.eye(SYMBOLS, dtype=np.float32)[np.stack([windows.T, windows.T[::-1]])].reshape(2, -1, SYMBOLS)
        before = np.concatenate([np.zeros_like(states[:, :1]), states[:, :-1]], axis=1).reshape(2, -1, HIDDEN)
        grads["symbol"] = shown.transpose(0, 2, 1) @ by_row
        grads["state"] = before.transpose(0, 2, 1) @ by_row
        return grads

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int, seed: int, batch: int = 64) -> None:
        """Fit the weights by Adam with a falling learning rate."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total = epochs * (len(windows) // batch)
        for step in range(1, total + 1):
            chosen = rng.integers(0, len(windows), batch)
            rate = 0.02 * (1 - step / (total + 1))
            for name, grad in self.gradients(windows[chosen], tags[chosen]).items():
                grad = np.clip(grad, -5, 5)
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad**2 - square[name])
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * change).astype(np.float32)

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each window, and the probability of each of them."""
        _, emissions = self._emissions(self._states(windows)[0])
        _, forward, backward = self._chain(emissions)
        chance = forward * backward
        chance /= chance.sum(-1, keepdims=True)
        best, came_from = emissions[0], []
        for emission in emissions[1:]:
            reached = best[:, :, None] + self.weights["transition"]
            came_from.append(reached.argmax(1))
            best = reached.max(1) + emission
        path = [best.argmax(-1)]
        for step in reversed(came_from):
            path.append(step[np.arange(len(windows)), path[-1]])
        tags = np.stack(path[::-1])
        return tags.T, np.take_along_axis(chance, tags[..., None], -1)[..., 0].T
