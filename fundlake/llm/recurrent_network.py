"""A gated recurrent network over word numbers with a class-factored output, in numpy.

Words are numbered by frequency; consecutive numbers form a class. The chance of a word is that of its
class times its own within the class, so a step costs two short softmax layers instead of one over the
whole vocabulary. The last number stands for all rarer words and is a class of its own.

Texts advance side by side as the columns of an array whose rows are the units, so each gate of all texts is one
contiguous block. Only what depends on the previous word runs word by word; the rest covers a window at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES, CLASS_WORDS = 64, 64
RARE = CLASSES * CLASS_WORDS


#: Output rows handled at once, so that their values stay in a processor's cache.
ROWS_AT_ONCE = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of `x`, in its place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _largest(weights: np.ndarray) -> float:
    """No output of states within -1 and 1 is larger than this."""
    return float(np.abs(weights).sum(axis=-2).max())


def _choose(x: np.ndarray, target: np.ndarray, slopes: bool, largest: float) -> np.ndarray:
    """Log-probability of each column's target row under a softmax of `x`, whose values are lost.

    With `slopes`, `x` becomes the gradient of the negative log-probability. Values up to `largest` need no
    scaling if their exponentials fit a 32-bit float.
    """
    columns = np.arange(x.shape[1])
    if largest > 80:
        x -= x.max(axis=0)
    found = x[target, columns]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    found -= np.log(total)
    if slopes:
        x *= 1 / total
        x[target, columns] -= 1
    return found


def _rows(x: np.ndarray) -> np.ndarray:
    """(steps, units, texts) as one row of units for each step and text."""
    return x.transpose(0, 2, 1).reshape(-1, x.shape[1])


def _group_sums(rows: np.ndarray, first: np.ndarray, few: int = 8) -> np.ndarray:
    """The sum of each group of rows; a group begins at each place in `first`. Small groups add up side by side."""
    size = np.diff(first, append=len(rows))
    sums = rows[first]
    for k in np.flatnonzero(size > few):
        rows[first[k]:first[k] + size[k]].sum(axis=0, out=sums[k])
    for k in range(1, few):
        more = np.flatnonzero((size > k) & (size <= few))
        sums[more] += rows[first[more] + k]
    return sums


@dataclass
class Network:
    """`end` is the number of the token that closes a text; a text starts with it as its input.

    The last row of the output weights, `classes` and `words`, is their bias.
    """

    end: int
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, end: int, counts: np.ndarray, hidden: int = 32, seed: int = 13) -> Network:
        """Untrained weights, with output biases that give each number its share of `counts` (RARE + 1 values)."""
        named = np.maximum(counts[:RARE], 0.01).reshape(CLASSES, CLASS_WORDS)
        share = np.append(named.sum(axis=1), max(counts[RARE], 0.01))
        draw = np.random.default_rng(seed)
        init = lambda *shape: (draw.normal(0, 1, shape) / np.sqrt(hidden)).astype(np.float32)
        biased = lambda weights, shares: np.concatenate([weights, np.log(shares)[..., None, :]], axis=-2, dtype=np.float32)
        return cls(end, {
            "embed": init(RARE + 1, hidden), "input": init(hidden, 3 * hidden), "input_bias": np.zeros(3 * hidden, np.float32),
            "state": init(hidden, 3 * hidden), "classes": biased(init(hidden, CLASSES + 1) / 10, share / share.sum()),
            "words": biased(init(CLASSES, hidden, CLASS_WORDS) / 10, named / named.sum(axis=1, keepdims=True))})

    def advance(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """(states, states before, gates, candidates, recurrent parts of the candidates), each (steps, units, texts).

        `x` holds the input numbers, (steps, texts); `h` the texts' states before them. The update gates come first, then the reset gates.
        """
        w, n = self.weights, len(h)
        gates = w["input"].T @ np.take(w["embed"], x, axis=0).transpose(0, 2, 1)
        gates += w["input_bias"][:, None]
        states, before, candidates = np.empty((3, len(x), *h.shape), np.float32)
        recurrent = np.empty_like(gates)
        goes_on, state = (x != self.end).astype(np.float32), np.ascontiguousarray(w["state"].T)
        for t in range(len(x)):
            h = np.multiply(h, goes_on[t], out=before[t])
            back = np.matmul(state, h, out=recurrent[t])
            gates[t, :2 * n] += back[:2 * n]
            _sigmoid(gates[t, :2 * n])
            candidate = np.multiply(gates[t, n:2 * n], back[2 * n:], out=candidates[t])
            candidate += gates[t, 2 * n:]
            np.tanh(candidate, out=candidate)
            h = np.subtract(h, candidate, out=states[t])
            h *= gates[t, :n]
            h += candidate
        return states, before, gates[:, :2 * n], candidates, recurrent[:, 2 * n:]

    def output(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each target after the state in its row; with `grads`, also adds the loss gradients and returns those of the states."""
        w, learn, n = self.weights, grads is not None, states.shape[1]
        order = np.argsort(targets.astype(np.int16), kind="stable")
        rows, targets = np.ones((len(order), n + 1), np.float32), targets[order]
        rows[:, :n] = np.take(states, order, axis=0)
        group, word = np.divmod(targets, CLASS_WORDS)
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        groups = [(k, slice(edges[k], edges[k + 1])) for k in np.flatnonzero(np.diff(edges))]
        within = np.empty((CLASS_WORDS, edges[-1]), np.float32)
        for k, own in groups:
            np.matmul(w["words"][k].T, rows[own].T, out=within[:, own])
        found, back = np.empty(len(rows), np.float32), np.empty((len(rows), n), np.float32) if learn else None
        if learn:
            grads["classes"], grads["words"] = np.zeros_like(w["classes"]), np.zeros_like(w["words"])
        largest, largest_within = _largest(w["classes"]), _largest(w["words"])
        for at in range(0, len(rows), ROWS_AT_ONCE):
            own = slice(at, at + ROWS_AT_ONCE)
            x = w["classes"].T @ rows[own].T
            found[own] = _choose(x, group[own], learn, largest)
            if learn:
                grads["classes"] += (x @ rows[own]).T
                np.matmul(x.T, w["classes"][:n].T, out=back[own])
            named = slice(at, min(at + ROWS_AT_ONCE, edges[-1]))
            if at < edges[-1]:
                found[named] += _choose(within[:, named], word[named], learn, largest_within)
        if learn:
            for k, own in groups:
                grads["words"][k] = (within[:, own] @ rows[own]).T
                back[own] += within[:, own].T @ w["words"][k, :n].T
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return found[place], np.take(back, place, axis=0) if learn else None

    def _window(self, x: np.ndarray, y: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, dict, float]:
        """(last states, gradients, mean loss) of one window; time runs along the first axis."""
        w, n = self.weights, len(h)
        states, before, gates, candidates, recurrent = self.advance(x, h)
        grads: dict = {}
        logs, back = self.output(_rows(states), y.ravel(), grads)
        back = np.ascontiguousarray(back.reshape(*x.shape, n).transpose(0, 2, 1))
        update, reset = gates[:, :n], gates[:, n:]
        # How much each gate's and candidate's input changes the state.
        by_candidate = (1 - update) * (1 - candidates**2)
        by_update = (before - candidates) * update * (1 - update)
        by_reset = recurrent * reset * (1 - reset)
        goes_on, carry = (x != self.end).astype(np.float32), 0
        d_back, d_candidate = np.empty((len(x), 3 * n, x.shape[1]), np.float32), np.empty_like(candidates)
        for t in range(len(x) - 1, -1, -1):
            d = back[t]
            d += carry
            np.multiply(d, by_candidate[t], out=d_candidate[t])
            np.multiply(d, by_update[t], out=d_back[t, :n])
            np.multiply(d_candidate[t], by_reset[t], out=d_back[t, n:2 * n])
            np.multiply(d_candidate[t], reset[t], out=d_back[t, 2 * n:])
            carry = w["state"] @ d_back[t]
            d *= update[t]
            carry += d
            carry *= goes_on[t]
        grads["state"] = (before @ d_back.transpose(0, 2, 1)).sum(axis=0)
        d_back[:, 2 * n:] = d_candidate
        # All places of a word add up first: its embedding and the input weights see their sum.
        order = np.argsort(x.ravel().astype(np.int16), kind="stable")
        words = x.ravel()[order]
        first = np.flatnonzero(np.diff(words, prepend=-1))
        sums, words = _group_sums(np.take(_rows(d_back), order, axis=0), first), words[first]
        grads |= {"input": w["embed"][words].T @ sums, "input_bias": sums.sum(axis=0), "embed": np.zeros_like(w["embed"])}
        grads["embed"][words] = sums @ w["input"].T
        return states[-1], {k: g / y.size for k, g in grads.items()}, -float(logs.mean())

    def train(self, tokens: np.ndarray, epochs: int = 2, streams: int = 64, window: int = 32, rate: float = 0.01) -> None:
        """Truncated backpropagation through time over parallel streams of the joined texts, with Adam."""
        length = (len(tokens) - 1) // streams
        if length < 1:
            return
        x = np.concatenate([[self.end], tokens])[:streams * length].reshape(streams, length).T
        y = tokens[:streams * length].reshape(streams, length).T
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, step = epochs * -(-length // window), 0
        for _ in range(epochs):
            h = np.zeros((self.weights["state"].shape[0], streams), dtype=np.float32)
            for at in range(0, length, window):
                h, grads, _ = self._window(x[at:at + window], y[at:at + window], h)
                step += 1
                size = np.sqrt(sum(float(np.square(g).sum()) for g in grads.values()))
                pace = rate * (1 - step / (steps + 1))
                for k, g in grads.items():
                    g *= min(1.0, 1.0 / max(size, 1e-9))
                    first[k] *= 0.9
                    first[k] += 0.1 * g
                    second[k] *= 0.99
                    g *= g
                    g *= 0.01
                    second[k] += g
                    np.sqrt(second[k], out=g)
                    g += 1e-7 * (1 - 0.99**step)**0.5
                    np.divide(first[k], g, out=g)
                    g *= pace * (1 - 0.99**step)**0.5 / (1 - 0.9**step)
                    self.weights[k] -= g

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray, together: int = 512, at_once: int = 1 << 12) -> np.ndarray:
        """Natural log-probability of each whole text tokens[offsets[i]:offsets[i + 1]].

        `together` texts of similar length advance side by side, about `at_once` tokens in a window, and each carries its state to its end.
        """
        length, total = np.diff(offsets), np.zeros(len(offsets) - 1)
        order = np.argsort(-length, kind="stable")
        for texts in np.split(order, range(together, len(order), together)):
            left, at = length[texts], offsets[texts]
            h, last = np.zeros((self.weights["state"].shape[0], len(texts)), dtype=np.float32), np.full(len(texts), self.end)
            while live := int(np.count_nonzero(left > 0)):
                # The longest come first. A text that ends within the window repeats its last token, which is not counted.
                texts, left, at = texts[:live], left[:live], at[:live]
                steps = np.arange(min(int(left[0]), max(16, at_once // live)))[:, None]
                y = tokens[at + np.minimum(steps, left - 1)]
                states = self.advance(np.concatenate([last[None, :live], y[:-1]]), h[:, :live])[0]
                counted = (steps < left).ravel()
                found, _ = self.output(_rows(states)[counted], y.ravel()[counted])
                total += np.bincount(np.broadcast_to(texts, y.shape).ravel()[counted], found, minlength=len(total))
                h, last, left, at = states[-1], y[-1], left - len(y), at + len(y)
        return total
