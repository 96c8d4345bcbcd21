"""A small gated recurrent network over symbols, in numpy.

It reads a symbol at a time and predicts the next in two steps: first its
class, then the symbol among the members of that class.  Symbol ``s`` belongs
to class ``s // MEMBERS``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

CLASSES = MEMBERS = 32
SYMBOLS = CLASSES * MEMBERS
HIDDEN = 16
LANES = 512       # texts read side by side
STEPS = 16        # symbols through which an error is carried back
START = 0         # symbol that stands before the first of a text and after its last

# Parts of the network and their shapes, in the order in which they are stored.
SHAPES = {"input": (SYMBOLS, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
          "class": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
          "member": (CLASSES, HIDDEN, MEMBERS), "member_bias": (CLASSES, MEMBERS)}
SIZES = {name: int(np.prod(shape)) for name, shape in SHAPES.items()}
WEIGHTS = sum(SIZES.values())


def parts(weights: np.ndarray) -> dict[str, np.ndarray]:
    """The network's parts as views of its ``WEIGHTS`` numbers."""
    cuts = np.cumsum([0, *SIZES.values()])
    return {name: weights[a:b].reshape(shape) for (name, shape), a, b in zip(SHAPES.items(), cuts, cuts[1:])}


def new_weights() -> np.ndarray:
    weights = np.random.default_rng(5).normal(0, 0.1, WEIGHTS).astype(np.float32)
    for name in ("class_bias", "member_bias"):
        parts(weights)[name][:] = 0
    return weights


def _step(net: dict, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what its gradient needs."""
    own, past = net["input"][symbols], state @ net["state"]
    gates = 1 / (1 + np.exp(-(own[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])))
    keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(own[:, 2 * HIDDEN:] + use * past[:, 2 * HIDDEN:])
    return fresh + keep * (state - fresh), gates, fresh, past[:, 2 * HIDDEN:]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _predict(net: dict, states: np.ndarray, targets: np.ndarray, change: dict | None = None) -> np.ndarray:
    """Probability of each target after its state.  With ``change`` the
    gradient of their mean log is left there, that of the states as ``states``."""
    kind, member = np.divmod(targets, MEMBERS)
    rows = np.arange(len(targets))
    chance = _softmax(states @ net["class"] + net["class_bias"])
    found = chance[rows, kind]
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    if change is not None:
        chance[rows, kind] -= 1
        chance /= len(targets)
        change["class"], change["class_bias"] = states.T @ chance, chance.sum(axis=0)
        change["member"], change["member_bias"] = np.zeros(SHAPES["member"], np.float32), np.zeros(
            SHAPES["member_bias"], np.float32)
        back = chance @ net["class"].T
    for group in range(CLASSES):
        own = order[bounds[group]:bounds[group + 1]]
        if not len(own):
            continue
        inside = _softmax(states[own] @ net["member"][group] + net["member_bias"][group])
        places = np.arange(len(own)), member[own]
        found[own] *= inside[places]
        if change is not None:
            inside[places] -= 1
            inside /= len(targets)
            change["member"][group], change["member_bias"][group] = states[own].T @ inside, inside.sum(axis=0)
            back[own] += inside @ net["member"][group].T
    if change is not None:
        change["states"] = back
    return found


def _gradient(net: dict, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradient of the mean negative log-likelihood of a window (steps by
    lanes), carried back to its start, and the last state.  The state is
    forgotten where a text starts."""
    kept, states = [], []
    for symbols in inputs:
        state = state * (symbols != START)[:, None]
        after, *rest = _step(net, symbols, state)
        kept.append((state, *rest))
        states.append(after)
        state = after
    change: dict[str, np.ndarray] = {}
    _predict(net, np.concatenate(states), targets.ravel(), change)
    from_output = change.pop("states").reshape(len(inputs), -1, HIDDEN)
    error = np.zeros_like(state)
    own = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
    change["state"] = np.zeros(SHAPES["state"], np.float32)
    for at in range(len(inputs) - 1, -1, -1):
        before, gates, fresh, past = kept[at]
        error += from_output[at]
        keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
        of_fresh = error * (1 - keep) * (1 - fresh * fresh)
        own[at, :, :HIDDEN] = error * (before - fresh)
        own[at, :, HIDDEN:2 * HIDDEN] = of_fresh * past
        own[at, :, :2 * HIDDEN] *= gates * (1 - gates)
        own[at, :, 2 * HIDDEN:] = of_fresh
        through = own[at].copy()
        through[:, 2 * HIDDEN:] *= use
        change["state"] += before.T @ through
        error = (error * keep + through @ net["state"].T) * (inputs[at] != START)[:, None]
    order = np.argsort(inputs, axis=None, kind="stable")
    symbols = inputs.ravel()[order]
    first = np.flatnonzero(np.diff(symbols, prepend=-1))
    change["input"] = np.zeros(SHAPES["input"], np.float32)
    change["input"][symbols[first]] = np.add.reduceat(own.reshape(-1, 3 * HIDDEN)[order], first)
    return change, state


class Trainer:
    """Improves a copy of ``weights`` window by window (Adam)."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.seen, self.windows = weights.astype(np.float32), rate, 0, 0
        self.mean, self.square = np.zeros(WEIGHTS, np.float32), np.zeros(WEIGHTS, np.float32)

    def read(self, symbols: np.ndarray) -> None:
        """Learn from texts in a row, each ended by ``START``.  They are cut
        into lanes; the state goes on from window to window."""
        lanes = min(LANES, max(1, len(symbols) // STEPS))
        length = (len(symbols) - 1) // lanes
        if length < 1:
            return
        inputs = np.concatenate([[START], symbols[:-1]]).astype(np.int64)[:length * lanes].reshape(lanes, length).T
        targets = symbols.astype(np.int64)[:length * lanes].reshape(lanes, length).T
        net, state = parts(self.weights), np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, STEPS):
            change, state = _gradient(net, inputs[at:at + STEPS], targets[at:at + STEPS], state)
            self._improve(np.concatenate([change[name].ravel() for name in SHAPES]))
        self.seen += len(symbols)

    def _improve(self, slope: np.ndarray) -> None:
        slope *= min(1.0, 1.0 / (float(np.sqrt(slope @ slope)) + 1e-9))
        self.windows += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        scale = self.rate / (1 - 0.9 ** self.windows)
        self.weights -= scale * self.mean / (np.sqrt(self.square / (1 - 0.99 ** self.windows)) + 1e-6)


def _lanes(lengths: np.ndarray) -> Iterator[list[int]]:
    """Deal texts, longest first, to the lane with the fewest symbols."""
    count = int(min(LANES, len(lengths), max(1, lengths.sum() // max(lengths.max(), 1))))
    heap: list[tuple[int, int]] = [(0, lane) for lane in range(count)]
    dealt: list[list[int]] = [[] for _ in range(count)]
    for text in np.argsort(-lengths, kind="stable").tolist():
        size, lane = heap[0]
        dealt[lane].append(text)
        heapq.heapreplace(heap, (size + int(lengths[text]), lane))
    yield from dealt


def log10_likelihoods(weights: np.ndarray, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Of each text, ``symbols[bounds[i]:bounds[i + 1]]``, the log10 probability
    of its symbols.  Every text is read from its first to its last symbol."""
    lengths = np.diff(bounds)
    if not len(symbols):
        return np.zeros(len(lengths))
    net = parts(weights)
    lanes = [np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in texts]) for texts in _lanes(lengths)]
    lanes.sort(key=len, reverse=True)
    places = np.full((len(lanes[0]), len(lanes)), -1, np.int64)
    for lane, own in enumerate(lanes):
        places[:len(own), lane] = own
    alive = (places >= 0).sum(axis=1)       # lanes still open, always the first ones
    before = np.concatenate([[START], symbols[:-1]])
    before[bounds[:-1][lengths > 0]] = START
    out = np.zeros(len(symbols), np.float64)
    state = np.zeros((len(lanes), HIDDEN), np.float32)
    for at in range(0, len(places), 64):
        states, own = [], []
        for row, open_lanes in zip(places[at:at + 64], alive[at:at + 64]):
            row = row[:open_lanes]
            inputs = before[row]
            state = _step(net, inputs, state[:open_lanes] * (inputs != START)[:, None])[0]
            states.append(state)
            own.append(row)
        reached = np.concatenate(own)
        out[reached] = np.log10(np.maximum(_predict(net, np.concatenate(states), symbols[reached]), 1e-30))
    ends = np.concatenate([[0], np.cumsum(out)])
    return ends[bounds[1:]] - ends[bounds[:-1]]
