"""A gated recurrent language model over word numbers, in NumPy.

The output is factored into classes: the chance of a word is the chance of its class times its
chance within the class, so a step costs twice the square root of the vocabulary.
"""

from __future__ import annotations

from types import EllipsisType

import numpy as np

CLASS_SIZE = 64
# Texts are read in as many parallel streams, between these limits, as leave so many steps of descent.
STREAMS = 16, 256
STEPS = 400
# Scoring computes the chances of about this many words at a time, which fit the processor's cache.
SCORED_WORDS = 4_096


def _chances(logits: np.ndarray, weights: np.ndarray, chosen: np.ndarray, slope: bool) -> np.ndarray:
    """Log chance of the ``chosen`` column of each row; with ``slope``, its slope replaces the logits.

    States lie between -1 and 1, so small weights can't move the chances far from the bias, and
    the exponentials neither overflow nor vanish as they are. Otherwise the logits are lowered.
    """
    if np.abs(weights).sum(-2).max() > 40:
        logits -= logits.max(1, keepdims=True)
    at = np.arange(len(logits)) * logits.shape[1] + chosen
    scores = logits.ravel()[at]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    if slope:
        logits *= (1 / total)[:, None]
        logits.ravel()[at] -= 1
    return scores - np.log(total)


class RecurrentModel:
    """``counts`` of the words give their number and the chances that training starts from.

    Word 0 also stands before the first word of a text, where the state is zero.
    """

    def __init__(self, counts: np.ndarray, hidden: int = 24, seed: int = 0) -> None:
        classes = -(-len(counts) // CLASS_SIZE)
        padded = np.zeros(classes * CLASS_SIZE)
        padded[: len(counts)] = np.maximum(counts, 0.5)
        padded = padded.reshape(classes, CLASS_SIZE)
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) * 0.1).astype(np.float32)

        self.hidden = hidden
        with np.errstate(divide="ignore"):
            in_class = np.maximum(np.log(padded / padded.sum(1, keepdims=True)), -30)
        self.parts = {
            "enter": weights(len(counts), 3 * hidden),
            "recur": weights(hidden, 3 * hidden),
            "gate": np.repeat(np.array([1, 0, 0], np.float32), hidden),
            # The last row of these is the bias.
            "class": np.vstack([weights(hidden, classes), np.log(padded.sum(1) / padded.sum()).astype(np.float32)]),
            "word": np.concatenate([weights(classes, hidden, CLASS_SIZE), in_class.astype(np.float32)[:, None]], axis=1),
        }
        self._seen = {name: np.full_like(part, 1e-3) for name, part in self.parts.items()}

    def weights(self) -> np.ndarray:
        """All weights and the sums that set their step sizes, in one row."""
        return np.concatenate([part.ravel() for group in (self.parts, self._seen) for part in group.values()])

    def set_weights(self, weights: np.ndarray) -> None:
        for group in (self.parts, self._seen):
            for name, part in group.items():
                group[name] = weights[: part.size].reshape(part.shape).astype(np.float32)
                weights = weights[part.size :]

    def _step(self, entering: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, given what each word and the gates' bias add to it."""
        h = self.hidden
        recurring = state @ self.parts["recur"]
        gates = np.empty((2, len(state), h), np.float32)
        np.add(entering[:, :h], recurring[:, :h], out=gates[0])
        np.add(entering[:, h : 2 * h], recurring[:, h : 2 * h], out=gates[1])
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates
        new = reset * recurring[:, 2 * h :]
        new += entering[:, 2 * h :]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, reset, new, recurring[:, 2 * h :]

    def _output(
        self, states: np.ndarray, words: np.ndarray, gradient: dict[str, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log chance of each word after its state; with ``gradient``, also what to change."""
        outer, inner = self.parts["class"], self.parts["word"]
        group = (words // CLASS_SIZE).astype(np.uint16)
        # In order of their class, the words of one class are a slice.
        order = np.argsort(group, kind="stable")
        group, place = group[order], (words % CLASS_SIZE)[order]
        bounds = np.searchsorted(group, np.arange(len(inner) + 1))
        slices = [(k, slice(bounds[k], bounds[k + 1])) for k in np.flatnonzero(np.diff(bounds))]
        biased = np.ones((len(words), self.hidden + 1), np.float32)
        biased[:, :-1] = states[order]
        by_class = biased @ outer
        in_class = np.empty((len(words), CLASS_SIZE), np.float32)
        for k, own in slices:
            np.matmul(biased[own], inner[k], out=in_class[own])
        slope = gradient is not None
        found = _chances(by_class, outer[:-1], group, slope) + _chances(in_class, inner[:, :-1], place, slope)
        scores = np.empty_like(found)
        scores[order] = found
        if gradient is None:
            return scores, None
        gradient["class"] += biased.T @ by_class
        change = by_class @ outer[:-1].T
        for k, own in slices:
            np.matmul(biased[own].T, in_class[own], out=gradient["word"][k])
            change[own] += in_class[own] @ inner[k, :-1].T
        back = np.empty_like(change)
        back[order] = change
        return scores, back

    def fit(self, texts: list[np.ndarray], window: int = 20, epochs: int = 2, rate: float = 0.1) -> None:
        """Truncated backpropagation through time over texts that each end with word 0.

        The texts are laid end to end in parallel streams; the first ones fill up the last stream.
        The state is carried from window to window, errors only within one, and word 0 clears the
        state for the next text.
        """
        joined = np.concatenate([[0], *texts]) if texts else np.zeros(1, dtype=np.int64)
        streams = int(np.clip(len(joined) // (window * STEPS), *STREAMS))
        steps = -(-(len(joined) - 1) // streams)
        h = self.hidden
        if not steps:
            return
        before = np.resize(joined[:-1], steps * streams).reshape(streams, steps).T
        after = np.resize(joined[1:], steps * streams).reshape(streams, steps).T
        for _ in range(epochs):
            state = np.zeros((streams, h), dtype=np.float32)
            for low in range(0, steps, window):
                gradient = {name: np.zeros_like(part) for name, part in self.parts.items() if name != "enter"}
                taken, states = [], []
                read = before[low : low + window]
                goes_on = (read != 0).astype(np.float32)[:, :, None]
                entering = self.parts["enter"][read]
                entering += self.parts["gate"]
                for t in range(len(read)):
                    state = state * goes_on[t]
                    result = self._step(entering[t], state)
                    taken.append((state, *result[1:]))
                    state = result[0]
                    states.append(state)
                flat = np.concatenate(states)
                _, back = self._output(flat, after[low : low + window].ravel(), gradient)
                back = back.reshape(len(states), streams, h)
                error = np.zeros_like(state)
                # The slopes take the place of what entered.
                for t in range(len(states) - 1, -1, -1):
                    old, keep, reset, new, recurring = taken[t]
                    error += back[t]
                    kept = error * keep
                    inner = error - kept
                    slope = entering[t]
                    fresh = inner * (1 - new * new)
                    within = fresh * reset
                    inner *= keep
                    np.multiply(inner, old - new, out=slope[:, :h])
                    np.multiply(within * recurring, 1 - reset, out=slope[:, h : 2 * h])
                    slope[:, 2 * h :] = within
                    gradient["recur"] += old.T @ slope
                    kept += slope @ self.parts["recur"].T
                    slope[:, 2 * h :] = fresh
                    error = kept * goes_on[t]
                gradient["gate"][:] = 0
                for name, change in gradient.items():
                    self._descend(name, ..., change / streams, rate)
                # Of the words' own weights, only those of words in this window change.
                read = read.ravel()
                order = np.argsort(read, kind="stable")
                first = np.flatnonzero(np.diff(read[order], prepend=-1))
                # Read as complex numbers, two weights are summed at once.
                pairs = entering.reshape(-1, 3 * h).view(np.float32 if h % 2 else np.complex64)[order]
                change = np.add.reduceat(pairs, first).view(np.float32) / streams
                self._descend("enter", read[order[first]], change, rate)

    def _descend(self, name: str, rows: np.ndarray | EllipsisType, change: np.ndarray, rate: float) -> None:
        change = np.clip(change, -1, 1)
        seen = self._seen[name][rows] + change * change
        self._seen[name][rows] = seen
        change *= rate
        change /= np.sqrt(seen)
        self.parts[name][rows] -= change

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log chance of each whole text; every text ends with word 0."""
        sizes = np.array([len(x) for x in texts])
        order = np.argsort(-sizes, kind="stable")
        scores = np.zeros(len(texts))
        joined = np.concatenate(texts)
        starts = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        state = np.zeros((len(texts), self.hidden), dtype=np.float32)
        word = np.zeros(len(texts), dtype=np.int64)
        enter = self.parts["enter"] + self.parts["gate"]
        states, words, owners, held = [], [], [], 0
        # Texts are in order of length, so those that go on come first.
        going = np.searchsorted(-sizes, -np.arange(int(sizes[0])), "left")
        for t, size in enumerate(going.tolist()):
            state = self._step(enter[word[:size]], state[:size])[0]
            word = joined[starts[:size] + t]
            states.append(state), words.append(word), owners.append(order[:size])
            held += size
            if held >= SCORED_WORDS or t == len(going) - 1:
                found, _ = self._output(np.concatenate(states), np.concatenate(words))
                scores += np.bincount(np.concatenate(owners), found, len(texts))
                states, words, owners, held = [], [], [], 0
        return scores
