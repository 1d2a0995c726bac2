"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Texts are tagged in fixed windows.  The LSTM reads a window in both directions and
scores each tag per character; the CRF adds scores for pairs of neighbouring tags
and finds the best path.  Tags are "outside", and "begin" and "inside" per kind.
"""

from __future__ import annotations

import numpy as np

WINDOW = 96
HIDDEN = 16
_ALPHABET = 130  # ASCII, any other character, padding


def encode(text: str, size: int = WINDOW) -> np.ndarray:
    """Character numbers of a window, padded to ``size``."""
    codes = np.frombuffer(text[:size].encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.pad(np.minimum(codes, 128).astype(np.int64), (0, size - len(codes)), constant_values=129)


def tags_of(spans: list[tuple[int, int, int]], size: int = WINDOW) -> np.ndarray:
    """Tags of ``(kind, start, end)`` spans, cut to the window."""
    out = np.zeros(size, np.int64)
    for kind, start, end in spans:
        out[max(start, 0):max(end, 0)] = 2 * kind + 2
        if 0 <= start < size:
            out[start] = 2 * kind + 1
    return out


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class CharTagger:
    """The model; ``weights`` holds its arrays by name."""

    def __init__(self, kinds: int, hidden: int = HIDDEN, seed: int = 2):
        rng = np.random.default_rng(seed)
        tags = 2 * kinds + 1
        self.hidden, self.tags = hidden, tags
        self.weights = {"trans": np.zeros((tags, tags)), "out_b": np.zeros(tags),
                        "out": rng.normal(0, 0.2, (2 * hidden, tags))}
        for side in "fb":
            bias = np.zeros(4 * hidden)
            bias[hidden:2 * hidden] = 1  # remember by default
            self.weights |= {f"in_{side}": rng.normal(0, 0.3, (_ALPHABET, 4 * hidden)) + bias,
                             f"rec_{side}": rng.normal(0, 0.2, (hidden, 4 * hidden))}

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what the way back needs."""
        n, size, h = len(x), x.shape[1], self.hidden
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        out, tape = np.empty((n, size, h), np.float32), []
        first, again = (self.weights[f"{w}_{side}"].astype(np.float32) for w in ("in", "rec"))
        for t in range(size) if side == "f" else range(size - 1, -1, -1):
            gates = first[x[:, t]] + state @ again
            gates[:, :3 * h] = 1 / (1 + np.exp(-gates[:, :3 * h]))
            gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
            add, keep, show, new = (gates[:, i * h:(i + 1) * h] for i in range(4))
            tape.append((t, gates, cell, state))
            cell = keep * cell + add * new
            state = show * np.tanh(cell)
            out[:, t] = state
        return out, tape

    def _back(self, x: np.ndarray, side: str, tape: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction from the gradients of its hidden states."""
        h = self.hidden
        again = self.weights[f"rec_{side}"]
        grad_in, grad_rec = np.zeros((_ALPHABET, 4 * h)), np.zeros((h, 4 * h))
        state, cell = np.zeros((len(x), h)), np.zeros((len(x), h))
        for t, gates, before, last in reversed(tape):
            add, keep, show, new = (gates[:, i * h:(i + 1) * h] for i in range(4))
            shown = np.tanh(keep * before + add * new)
            state = state + slope[:, t]
            cell = cell + state * show * (1 - shown ** 2)
            d = np.concatenate([cell * new * add * (1 - add), cell * before * keep * (1 - keep),
                                state * shown * show * (1 - show), cell * add * (1 - new ** 2)], 1)
            np.add.at(grad_in, x[:, t], d)
            grad_rec += last.T @ d
            state, cell = d @ again.T, cell * keep
        return {f"in_{side}": grad_in, f"rec_{side}": grad_rec}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores per character of each window."""
        both = np.concatenate([self._read(x, side)[0] for side in "fb"], 2)
        return both @ self.weights["out"] + self.weights["out_b"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log-likelihood of the tag paths ``y``."""
        n, size = x.shape
        read = {side: self._read(x, side) for side in "fb"}
        both = np.concatenate([read[side][0] for side in "fb"], 2)
        emit, trans = both @ self.weights["out"] + self.weights["out_b"], self.weights["trans"]
        ahead, behind = np.empty_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, size):
            ahead[:, t] = emit[:, t] + _sum_exp(ahead[:, t - 1, :, None] + trans, 1)
        for t in range(size - 2, -1, -1):
            behind[:, t] = _sum_exp(trans + (emit[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        slope = np.exp(ahead + behind - total)
        slope[np.arange(n)[:, None], np.arange(size), y] -= 1
        moves = np.exp(ahead[:, :-1, :, None] + trans + (emit[:, 1:] + behind[:, 1:])[:, :, None] - total[..., None]).sum((0, 1))
        np.add.at(moves, (y[:, :-1], y[:, 1:]), -1)
        out = {"trans": moves, "out_b": slope.sum((0, 1)), "out": np.einsum("nth,ntk->hk", both, slope, optimize=True)}
        hidden = slope @ self.weights["out"].T
        for i, side in enumerate("fb"):
            out |= self._back(x, side, read[side][1], hidden[:, :, i * self.hidden:(i + 1) * self.hidden])
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02, seed: int = 2) -> CharTagger:
        """Train with Adam on windows ``x`` and their tags ``y``."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for start in range(0, len(x), batch):
                part = order[start:start + batch]
                step += 1
                for k, slope in self._gradients(x[part], y[part]).items():
                    slope = np.clip(slope / len(part), -5, 5)
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope ** 2 - square[k])
                    self.weights[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9 ** step)
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8))
        return self

    def decode(self, x: np.ndarray) -> list[list[tuple[int, int, int, float]]]:
        """Spans ``(kind, start, end, weight)`` on the best path of each window.

        The weight is how far the span's tags score above "outside".  A span that
        began before the window starts at 0.
        """
        emit, trans = self.scores(x), self.weights["trans"]
        best, came = emit[:, 0], np.zeros((*emit.shape[:2], self.tags), np.int8)
        for t in range(1, emit.shape[1]):
            ways = best[:, :, None] + trans
            came[:, t] = ways.argmax(1)
            best = ways.max(1) + emit[:, t]
        path = np.empty(emit.shape[:2], np.int64)
        path[:, -1] = best.argmax(1)
        for t in range(emit.shape[1] - 1, 0, -1):
            path[:, t - 1] = came[np.arange(len(x)), t, path[:, t]]
        out = []
        for row, tags in enumerate(path):
            spans, t = [], 0
            while t < len(tags):
                if tags[t] % 2 == 1 or t == 0 and tags[t]:
                    end, inside = t + 1, tags[t] + tags[t] % 2
                    while end < len(tags) and tags[end] == inside:
                        end += 1
                    gain = emit[row, np.arange(t, end), tags[t:end]] - emit[row, t:end, 0]
                    spans.append((int(tags[t] - 1) // 2, t, end, float(gain.sum())))
                    t = end
                else:
                    t += 1
            out.append(spans)
        return out
