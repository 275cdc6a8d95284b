"""A gated recurrent language model in numpy, with a class-factored softmax.

Tokens are numbered so that the frequent words come first, in classes of
``CLASS_WORDS``, followed by single tokens that each stand for a band of rarer words
and are classes of their own. A word's probability is that of its class times that of
the word in its class, so a step costs two short softmaxes instead of one over the
whole vocabulary. Texts run side by side in lanes; a lane carries its state from one
window to the next and clears it where a new text begins.
"""

from __future__ import annotations

import copy
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CLASS_WORDS = 64
HIDDEN = 32
NONE = -1
NEVER = -1e9


@dataclass
class Lanes:
    """Texts laid side by side: ``tokens[t, lane]``, the text of each place (or
    NONE), and where a text begins."""

    tokens: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def window(self, at: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, texts and beginnings of some steps, without lanes that have ended."""
        running = int((self.text[at] != NONE).sum())
        part = slice(at, at + size), slice(0, running)
        return self.tokens[part], self.text[part], self.first[part]


def lay_out(texts: list[np.ndarray], lanes: int) -> Lanes:
    """Deal texts to lanes, the longest first, each to the shortest lane."""
    heap = [(0, k) for k in range(min(lanes, len(texts)))]
    places = []
    for i in sorted(range(len(texts)), key=lambda i: (-len(texts[i]), i)):
        used, lane = heapq.heappop(heap)
        places.append((i, lane, used))
        heapq.heappush(heap, (used + len(texts[i]), lane))
    shape = max(used for used, _ in heap), len(heap)
    laid = Lanes(np.zeros(shape, np.int32), np.full(shape, NONE, np.int32), np.zeros(shape, bool))
    # The longest lanes come first, so that those still running are a prefix.
    rank = {lane: k for k, (_, lane) in enumerate(sorted(heap, reverse=True))}
    for i, lane, at in places:
        lane = rank[lane]
        laid.tokens[at : at + len(texts[i]), lane] = texts[i]
        laid.text[at : at + len(texts[i]), lane] = i
        laid.first[at, lane] = True
    return laid


# These work in place on arrays with a column per token: most of the time goes into small
# arrays, where a new array, or a loop over many short rows, costs as much as the arithmetic.
def _softmax(x: np.ndarray, scale: np.float32) -> np.ndarray:
    """Chances in each column, times ``scale``."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x *= scale / x.sum(axis=0)
    return x


def _log_chance(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of one target in each column under a softmax."""
    x -= x.max(axis=0)
    own = x[target, np.arange(len(target))]
    return own - np.log(np.exp(x, out=x).sum(axis=0))


class RecurrentModel:
    """Parameters by name in ``p``; ``words`` frequent words, then single tokens."""

    def __init__(self, frequency: np.ndarray, words: int, hidden: int = HIDDEN, seed: int = 5):
        """``frequency``: expected occurrences of each token, the words' descending."""
        self.words, self.hidden = words, hidden
        self.word_classes = -(-words // CLASS_WORDS)
        tokens = np.arange(len(frequency))
        self.class_of = np.where(
            tokens < words, tokens // CLASS_WORDS, tokens - words + self.word_classes
        )
        share = np.log(np.maximum(frequency, 0.5))
        totals = np.bincount(self.class_of, np.maximum(frequency, 0.5))
        draw = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) * 0.1).astype(np.float32)

        # "input" has columns for the gates to keep and to reset and for new content; "state"
        # for recalled content and both gates. The last column of the two output layers is
        # added whatever the state is.
        self.p = {
            "input": small(len(frequency), 3 * hidden),
            "state": np.roll(small(hidden, 3 * hidden), hidden, axis=1),
            "class": np.zeros((len(totals), hidden + 1), np.float32),
            "word": np.zeros((self.word_classes * CLASS_WORDS, hidden + 1), np.float32),
        }
        self.p["class"][:, -1] = np.log(totals / totals.sum())
        self.p["word"][:, -1] = NEVER  # in places of the last class that no word takes
        self.p["word"][:words, -1] = share[:words]

    def copy(self) -> RecurrentModel:
        """A model with parameters of its own."""
        other = copy.copy(self)
        other.p = {name: x.copy() for name, x in self.p.items()}
        return other

    def pack(self) -> bytes:
        return np.concatenate([x.ravel() for x in self.p.values()]).astype("<f4").tobytes()

    def unpack(self, packed: bytes | np.ndarray) -> None:
        flat, at = np.frombuffer(packed, "<f4"), 0
        for name, x in self.p.items():
            self.p[name] = flat[at : at + x.size].reshape(x.shape).copy()
            at += x.size

    def _states(
        self, token: np.ndarray, first: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """States after each token of a window, and what led to them: the states before,
        the new content and the part of it that the reset gate lets through, and the gates
        to keep and to reset.

        All are laid out as (step, unit, lane), so that a gate is one piece of memory.
        """
        n, (steps, lanes) = self.hidden, token.shape
        # Gates are 1 / (1 + exp(-x)), and tanh(x) is 2 / (1 + exp(-2 * x)) - 1, which is
        # faster; the factors of x are applied once, to the parameters.
        factor = np.repeat(np.float32([-1, -1, -2]), n)
        # Holds what each token adds, until gates and new content take its place.
        inner = np.ascontiguousarray((self.p["input"] * factor)[token].transpose(0, 2, 1))
        weights = np.ascontiguousarray((self.p["state"] * np.roll(factor, n)).T)
        states, old, recalled = np.empty((3, steps, n, lanes), np.float32)
        u, begins = np.empty((3 * n, lanes), np.float32), first.any(axis=1)
        for t in range(steps):
            before, gates, new, after = old[t], inner[t, : 2 * n], inner[t, 2 * n :], states[t]
            if begins[t]:
                np.multiply(state, ~first[t], out=before)
            else:
                before[:] = state
            np.matmul(weights, before, out=u)
            gates += u[n:]
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            recalled[t] = u[:n]
            new += np.multiply(gates[n:], u[:n], out=u[:n])
            np.exp(new, out=new)
            new += 1
            np.divide(2, new, out=new)
            new -= 1
            np.subtract(before, new, out=after)
            after *= gates[:n]
            after += new
            state = after
        return states, old, inner[:, 2 * n :], recalled, inner[:, :n], inner[:, n : 2 * n]

    def _by_class(
        self, states: np.ndarray, tokens: np.ndarray, used: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """The used places of a window in order of their targets' classes, those targets, the
        states there with a 1 behind each, and the words and places of each class."""
        places = np.flatnonzero(used)
        target = tokens.ravel()[places]
        classes = self.class_of[target]
        order = np.argsort(classes.astype(np.int16), kind="stable")
        places, target = places[order], target[order]
        h = np.ones((len(places), self.hidden + 1), np.float32)
        h[:, :-1] = states.transpose(0, 2, 1).reshape(-1, self.hidden)[places]
        cuts = np.searchsorted(classes[order], np.arange(self.word_classes + 1)).tolist()
        groups = [
            (slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS), slice(a, b))
            for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        return places, target, h, groups

    def _inside(self, h: np.ndarray, groups: list[tuple[slice, slice]]) -> np.ndarray:
        """Scores of the words in each target's class, for the targets that are words."""
        inside = np.empty((CLASS_WORDS, groups[-1][1].stop if groups else 0), np.float32)
        for words, k in groups:
            np.matmul(self.p["word"][words], h[k].T, out=inside[:, k])
        return inside

    def log_likelihoods(
        self, texts: list[np.ndarray], start: int, lanes: int = 512, window: int = 32
    ) -> np.ndarray:
        """Natural log-probability of each whole text; ``start`` precedes its first token.

        More lanes than the longest text can fill would not end sooner, and would need
        room for its length in each of them.
        """
        total = np.zeros(len(texts))
        if not texts:
            return total
        sizes = [len(x) for x in texts]
        lanes = min(lanes, -(-sum(sizes) // max(sizes)))
        laid = lay_out(texts, lanes)
        for tokens, places, before, first, state in self._windows(laid, start, window):
            states = self._states(before, first, state)[0]
            state[:, : tokens.shape[1]] = states[-1]
            used, target, h, groups = self._by_class(states, tokens, places != NONE)
            found = _log_chance(self.p["class"] @ h.T, self.class_of[target])
            inside = self._inside(h, groups)
            words = inside.shape[1]
            found[:words] += _log_chance(inside, target[:words] % CLASS_WORDS)
            total += np.bincount(places.ravel()[used], found, minlength=len(texts))
        return total

    def _windows(self, laid: Lanes, start: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Each window's tokens, texts, the token before each, beginnings, and the state
        before the window, into which the caller writes the one after it."""
        kept = np.zeros((self.hidden, laid.tokens.shape[1]), np.float32)
        last = np.full((1, laid.tokens.shape[1]), start)
        for at in range(0, len(laid.tokens), size):
            tokens, places, first = laid.window(at, size)
            lanes = tokens.shape[1]
            before = np.concatenate([last[:, :lanes], tokens[:-1]])
            last = tokens[-1:]
            yield tokens, places, np.where(first, start, before), first, kept[:, :lanes]

    def train(
        self,
        texts: list[np.ndarray],
        start: int,
        lanes: int = 64,
        window: int = 32,
        rate: float = 0.03,
    ) -> None:
        """One pass of truncated backpropagation: gradients reach back to the start of
        a window, the state further. Steps are scaled by past gradients (Adagrad)."""
        if not texts:
            return
        laid = lay_out(texts, lanes)
        past = {name: np.full_like(x, 1e-4) for name, x in self.p.items()}
        for tokens, places, before, first, state in self._windows(laid, start, window):
            slopes = self._gradients(tokens, places != NONE, before, first, state)
            for name, (rows, slope) in slopes.items():
                np.clip(slope, -1, 1, out=slope)
                seen = past[name][rows]
                seen += slope * slope
                past[name][rows] = seen
                slope *= rate
                slope /= np.sqrt(seen)
                self.p[name][rows] -= slope

    def _gradients(
        self,
        tokens: np.ndarray,
        used: np.ndarray,
        before: np.ndarray,
        first: np.ndarray,
        state: np.ndarray,
    ) -> dict[str, tuple[slice | np.ndarray, np.ndarray]]:
        """Of each parameter, the rows that have slopes, and these; ``state`` moves on."""
        n, p, every = self.hidden, self.p, slice(None)
        states, old, new, recalled, keep, reset = self._states(before, first, state)
        state[:] = states[-1]
        places, target, h, groups = self._by_class(states, tokens, used)
        share = np.float32(1 / max(1, len(target)))
        column = np.arange(len(target))
        wrong = _softmax(p["class"] @ h.T, share)
        wrong[self.class_of[target], column] -= share
        class_slope, back = wrong @ h, wrong.T @ p["class"]
        wrong, word_slope = self._inside(h, groups), np.zeros_like(p["word"])
        words = wrong.shape[1]
        wrong = _softmax(wrong, share)
        wrong[target[:words] % CLASS_WORDS, column[:words]] -= share
        for rows, k in groups:
            np.matmul(wrong[:, k], h[k], out=word_slope[rows])
            back[k] += wrong[:, k].T @ p["word"][rows]
        outer = np.zeros((tokens.size, n), np.float32)
        outer[places] = back[:, :-1]
        outer = np.ascontiguousarray(outer.reshape(*tokens.shape, n).transpose(0, 2, 1))
        # What does not depend on later steps is worked out for the whole window at once: how
        # the slope of a state acts on recalled content, both gates and new content.
        d = np.empty((len(tokens), 4, *state.shape), np.float32)
        to_recalled, to_keep, to_reset, to_new = d.transpose(1, 0, 2, 3)
        np.multiply(1 - keep, 1 - new * new, out=to_new)
        np.multiply((old - new) * keep, 1 - keep, out=to_keep)
        np.multiply(to_new, reset, out=to_recalled)
        recalled *= np.float32(-0.5)  # without the factor of the exponential
        np.multiply(to_recalled * recalled, 1 - reset, out=to_reset)
        carried, begins = np.zeros_like(state), first.any(axis=1)
        for t in range(len(tokens) - 1, -1, -1):
            own = outer[t]
            own += carried
            d[t] *= own
            np.matmul(p["state"], d[t, :3].reshape(3 * n, -1), out=carried)
            own *= keep[t]
            carried += own
            if begins[t]:
                carried *= ~first[t]
        d = d.reshape(len(tokens), 4 * n, -1).transpose(0, 2, 1).reshape(-1, 4 * n)
        state_slope = old.transpose(0, 2, 1).reshape(-1, n).T @ d[:, : 3 * n]
        order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
        kinds, starts = np.unique(before.ravel()[order], return_index=True)
        # Complex numbers add up two columns at once.
        input_slope = np.add.reduceat(d[order, n:].view(np.complex64), starts).view(np.float32)
        return {
            "input": (kinds, input_slope),
            "state": (every, state_slope),
            "class": (every, class_slope),
            "word": (every, word_slope),
        }
