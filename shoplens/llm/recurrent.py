"""A small gated recurrent network over word numbers, trained and run in numpy.

The output is factored: a softmax over classes, then one over the words of the class.
The last class has no words of its own; it stands for all words outside the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

HIDDEN = 24
CLASSES, CLASS_WORDS = 32, 64
VOCABULARY = CLASSES * CLASS_WORDS
WINDOW = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass
class RecurrentModel:
    """Weights by name; word ``VOCABULARY`` is any word outside, word 0 ends a text and starts the next."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, counts: np.ndarray, seed: int = 7) -> RecurrentModel:
        """A model that gives each of ``VOCABULARY + 1`` words its share of ``counts`` until it is trained."""
        random = np.random.default_rng(seed)
        counts = counts + 0.5
        by_class = counts[:-1].reshape(CLASSES, CLASS_WORDS)
        shapes = {"input": (VOCABULARY + 1, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "class": (HIDDEN, CLASSES + 1)}
        weights = {k: random.normal(0, 0.1, s) for k, s in shapes.items()}
        weights["word"] = random.normal(0, 0.02, (CLASSES, HIDDEN, CLASS_WORDS))
        weights["class_bias"] = np.log(np.append(by_class.sum(axis=1), counts[-1]) / counts.sum())
        weights["word_bias"] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return cls({k: w.astype(np.float32) for k, w in weights.items()})

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after reading one word per row, and what the backward pass needs."""
        own, past = self.weights["input"][words], state @ self.weights["state"]
        gates = _sigmoid(own[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(own[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        return fresh + keep * (state - fresh), keep, reset, fresh, past[:, 2 * HIDDEN :]

    def log_likelihood(self, states: np.ndarray, words: np.ndarray, grads: dict | None = None):
        """Natural log-probability of each word after its state; with ``grads`` also the loss's slope by state."""
        w = self.weights
        kinds = words // CLASS_WORDS
        logs = _log_softmax(states @ w["class"] + w["class_bias"])
        rows = np.arange(len(words))
        out = logs[rows, kinds]
        slope = None
        if grads is not None:
            error = np.exp(logs)
            error[rows, kinds] -= 1
            grads["class"] += states.T @ error
            grads["class_bias"] += error.sum(axis=0)
            slope = error @ w["class"].T
        order = np.argsort(kinds, kind="stable")
        ends = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            own = order[ends[k] : ends[k + 1]]
            if not len(own):
                continue
            logs = _log_softmax(states[own] @ w["word"][k] + w["word_bias"][k])
            place = (np.arange(len(own)), words[own] % CLASS_WORDS)
            out[own] += logs[place]
            if grads is not None:
                error = np.exp(logs)
                error[place] -= 1
                grads["word"][k] += states[own].T @ error
                grads["word_bias"][k] += error.sum(axis=0)
                slope[own] += error @ w["word"][k].T
        return out, slope

    def window_gradients(self, read: np.ndarray, said: np.ndarray, state: np.ndarray):
        """Back-propagation through one window (time x streams), cut at its start."""
        w, tape, states = self.weights, [], []
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        for words in read:
            going = (words != 0).astype(np.float32)[:, None]
            state = state * going
            after, *rest = self.step(words, state)
            tape.append((words, going, state, *rest))
            states.append(after)
            state = after
        logs, slope = self.log_likelihood(np.concatenate(states), said.ravel(), grads)
        slope = slope.reshape(*read.shape, HIDDEN)
        carried = np.zeros_like(state)
        inputs, pasts = (np.empty((*read.shape, 3 * HIDDEN), state.dtype) for _ in range(2))
        befores = np.empty((*read.shape, HIDDEN), state.dtype)
        for t in range(len(read) - 1, -1, -1):
            words, going, before, keep, reset, fresh, past = tape[t]
            up = carried + slope[t]
            d_fresh = up * (1 - keep) * (1 - fresh**2)
            d_keep = up * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * past * reset * (1 - reset)
            d_past = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            inputs[t] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            pasts[t], befores[t] = d_past, before
            carried = (up * keep + d_past @ w["state"].T) * going
        grads["state"] = befores.reshape(-1, HIDDEN).T @ pasts.reshape(-1, 3 * HIDDEN)
        order = np.argsort(read, axis=None, kind="stable")
        words, first = np.unique(read.ravel()[order], return_index=True)
        grads["input"][words] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
        return logs, grads, state

    def flat(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> RecurrentModel:
        """A model of the same shape with weights from a row made by ``flat``."""
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        parts = zip(self.weights.items(), np.split(flat.astype(np.float32), ends))
        return RecurrentModel({k: part.reshape(w.shape).copy() for (k, w), part in parts})

    def train(self, runs: Iterable[np.ndarray], rate: float, most_streams: int = 256) -> int:
        """Adam on truncated windows of all words; returns their number.

        A run holds whole texts, each ended by 0. It is cut into streams of equal length
        that are read side by side; the few words left over are read alone.
        """
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        steps = total = 0
        for said in runs:
            streams = min(max(len(said) // (32 * WINDOW), 1), most_streams)
            read = np.concatenate([np.zeros(1, said.dtype), said[:-1]])
            even = len(said) - len(said) % streams
            for part, width in ((slice(0, even), streams), (slice(even, None), 1)):
                reads, says = (x[part].reshape(width, -1).T for x in (read, said))
                state = np.zeros((width, HIDDEN), np.float32)
                for t in range(0, len(says), WINDOW):
                    _, grads, state = self.window_gradients(reads[t : t + WINDOW], says[t : t + WINDOW], state)
                    steps += 1
                    for k, g in grads.items():
                        g /= streams * WINDOW
                        mean[k] += 0.1 * (g - mean[k])
                        square[k] += 0.01 * (g * g - square[k])
                        scale = np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-6
                        self.weights[k] -= rate / (1 - 0.9**steps) * mean[k] / scale
            total += len(said)
        return total

    def score(self, words: np.ndarray, bounds: np.ndarray, lanes: int = 512) -> np.ndarray:
        """Natural log-probability of each whole text; ``words`` holds them in a row, each ended by 0.

        Texts are dealt to lanes that are read side by side, window by window; the
        state is carried from window to window to the end of the text.
        """
        sizes = np.diff(bounds)
        lanes = min(lanes, len(sizes))
        load = np.zeros(lanes, np.int64)
        lane = np.empty(len(sizes), np.int64)
        longest_first = np.argsort(-sizes, kind="stable")
        for start in range(0, len(sizes), lanes):
            own = longest_first[start : start + lanes]
            lane[own] = np.argsort(load, kind="stable")[: len(own)]
            load[lane[own]] += sizes[own]
        rank = np.argsort(np.argsort(-load, kind="stable"), kind="stable")
        lane, load = rank[lane], -np.sort(-load)
        texts = np.argsort(lane, kind="stable")
        ends = np.cumsum(sizes[texts])
        place = np.arange(ends[-1]) + np.repeat(bounds[:-1][texts] - ends + sizes[texts], sizes[texts])
        said, owner = words[place], np.repeat(texts, sizes[texts])
        read = np.concatenate([[0], said[:-1]]).astype(said.dtype)
        first = np.cumsum(load) - load
        out = np.zeros(len(sizes))
        state = np.zeros((lanes, HIDDEN), np.float32)
        for t in range(0, int(load[0]), WINDOW):
            active = int(np.searchsorted(-load, -t, side="left"))
            steps = np.arange(t, min(t + WINDOW, int(load[0])))[:, None]
            valid = steps < load[:active]
            at = np.where(valid, first[:active] + steps, 0)
            state, states = state[:active], np.empty((*at.shape, HIDDEN), np.float32)
            for k, row in enumerate(at):
                now = read[row]
                state = self.step(now, state * (now != 0)[:, None])[0]
                states[k] = state
            at = at[valid]
            out += np.bincount(owner[at], self.log_likelihood(states[valid], said[at])[0], len(out))
        return out
