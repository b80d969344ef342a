"""A gated recurrent network over token ids with a class-factored softmax, in NumPy.

Texts run side by side in lanes, one after another within a lane; a text's first
step starts from a zero state, and the state is carried from window to window
until its end. Training backpropagates within a window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOG10_E = float(np.log10(np.e))


@dataclass(frozen=True)
class Shape:
    """Sizes of the network. Tokens are numbered by falling frequency."""

    tokens: int
    hidden: int
    class_starts: tuple[int, ...]

    @property
    def classes(self) -> int:
        return len(self.class_starts)

    def class_of(self) -> np.ndarray:
        sizes = np.diff([*self.class_starts, self.tokens])
        return np.repeat(np.arange(self.classes), sizes)


def frequency_classes(counts: np.ndarray, classes: int) -> tuple[int, ...]:
    """Starts of classes that hold equal shares of the square roots of the counts (falling)."""
    mass = np.cumsum(np.sqrt(counts + 1.0))
    cuts = np.searchsorted(mass, mass[-1] * np.arange(classes) / classes)
    return tuple(int(x) for x in np.unique(np.concatenate([[0], cuts])) if x < len(counts))


def new_weights(shape: Shape, counts: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Small random weights; output biases start at the corpus frequencies."""
    rng = np.random.RandomState(seed)
    h, v, c = shape.hidden, shape.tokens, shape.classes
    smooth = counts + 1.0
    of = shape.class_of()
    mass = np.bincount(of, smooth, c)
    w = {
        "input": rng.normal(0, 0.3, (v, 3 * h)),
        "gates": rng.normal(0, 0.5 / np.sqrt(h), (h, 3 * h)),
        "class_w": np.zeros((h, c)),
        "class_b": np.log(mass / mass.sum()),
        "word_w": np.zeros((v, h)),
        "word_b": np.log(smooth / mass[of]),
    }
    w["input"][:, h : 2 * h] += 1.0
    return {k: x.astype(np.float32) for k, x in w.items()}


def lanes(tokens: np.ndarray, first: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deal texts to lanes, longest first to the shortest lane, and order lanes by length.

    Returns token ids, the text that each belongs to and whether it starts one,
    as (steps, lanes) with -1 beyond a lane's end, and lanes in use per step.
    """
    import heapq

    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    count = max(1, min(count, len(order)))
    heap = [(0, i) for i in range(count)]
    place = np.zeros(len(sizes), np.int64)
    lane = np.zeros(len(sizes), np.int64)
    for text in order.tolist():
        used, i = heap[0]
        place[text], lane[text] = used, i
        heapq.heapreplace(heap, (used + int(sizes[text]), i))
    length = np.zeros(count, np.int64)
    for used, i in heap:
        length[i] = used
    by_length = np.argsort(-length, kind="stable")
    rank = np.empty(count, np.int64)
    rank[by_length] = np.arange(count)
    steps = int(length.max()) if len(order) else 0
    owner = np.repeat(np.arange(len(sizes)), sizes)
    row = np.arange(len(tokens)) - np.repeat(first[:-1], sizes) + place[owner]
    ids = np.full((steps, count), -1, np.int32)
    texts = np.full((steps, count), -1, np.int32)
    starts = np.zeros((steps, count), bool)
    ids[row, rank[lane[owner]]] = tokens
    texts[row, rank[lane[owner]]] = owner
    starts[place[order], rank[lane[order]]] = True
    return ids, texts, starts, (ids >= 0).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1.0
    x *= 0.5
    return x


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _run(w, shape, ids, starts, state, keep):
    """States before every step of a window (steps, lanes, hidden) and the state after it."""
    h = shape.hidden
    steps, count = ids.shape
    states = np.zeros((steps, count, h), np.float32)
    tape = []
    for t in range(steps):
        state = np.where(starts[t][:, None], np.float32(0), state)
        states[t] = state
        seen = w["input"][np.maximum(ids[t], 0)]
        held = state @ w["gates"]
        rz = _sigmoid(seen[:, : 2 * h] + held[:, : 2 * h])
        r, z = rz[:, :h], rz[:, h:]
        new = np.tanh(seen[:, 2 * h :] + r * held[:, 2 * h :])
        if keep:
            tape.append((state, r, z, new, held[:, 2 * h :]))
        state = new + z * (state - new)
    return states, state, tape


def score(w: dict[str, np.ndarray], shape: Shape, tokens: np.ndarray, first: np.ndarray, count: int = 512, window: int = 32) -> np.ndarray:
    """log10 probability of each whole text."""
    ids, texts, starts, busy = lanes(tokens, first, count)
    out = np.zeros(len(first) - 1)
    state = np.zeros((ids.shape[1], shape.hidden), np.float32)
    of = shape.class_of()
    for low in range(0, len(ids), window):
        wide = busy[low]
        part = slice(low, low + window)
        now = ids[part, :wide]
        states, state, _ = _run(w, shape, now, starts[part, :wide], state[:wide], False)
        live = now >= 0
        logp = log_probabilities(w, shape, states[live], now[live], of)
        out += np.bincount(texts[part, :wide][live], logp, len(out))
    return out * LOG10_E


def log_probabilities(w, shape, states, ids, of) -> np.ndarray:
    """Natural log probability of each next token: that of its class, then that of the token in the class."""
    kind = of[ids]
    logp = _log_softmax(states @ w["class_w"] + w["class_b"])[np.arange(len(ids)), kind].astype(float)
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(shape.classes + 1))
    edges = [*shape.class_starts, shape.tokens]
    for c in np.flatnonzero(np.diff(bounds)):
        a, b = edges[c], edges[c + 1]
        if b - a > 1:
            rows = order[bounds[c] : bounds[c + 1]]
            words = _log_softmax(states[rows] @ w["word_w"][a:b].T + w["word_b"][a:b])
            logp[rows] += words[np.arange(len(rows)), ids[rows] - a]
    return logp


def train(w: dict[str, np.ndarray], shape: Shape, tokens: np.ndarray, first: np.ndarray, moments: dict, rate: float = 0.01, count: int = 256, window: int = 16) -> None:
    """One pass of truncated backpropagation over the texts, changing the weights in place."""
    ids, _, starts, busy = lanes(tokens, first, count)
    state = np.zeros((ids.shape[1], shape.hidden), np.float32)
    of = shape.class_of()
    for low in range(0, len(ids), window):
        wide = busy[low]
        now, fresh = ids[low : low + window, :wide], starts[low : low + window, :wide]
        states, after, tape = _run(w, shape, now, fresh, state[:wide], True)
        grads = _gradients(w, shape, now, fresh, states, tape, of)
        _adam(w, grads, moments, rate)
        state = after


def _gradients(w, shape, ids, starts, states, tape, of):
    h = shape.hidden
    live = ids >= 0
    flat, at = ids[live], states[live]
    n = np.float32(len(flat))
    g = {k: np.zeros_like(x) for k, x in w.items()}
    kind = of[flat]
    p = np.exp(_log_softmax(at @ w["class_w"] + w["class_b"]))
    p[np.arange(len(flat)), kind] -= 1
    g["class_w"], g["class_b"] = at.T @ p / n, p.sum(axis=0) / n
    back = p @ w["class_w"].T
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(shape.classes + 1))
    edges = [*shape.class_starts, shape.tokens]
    for c in np.flatnonzero(np.diff(bounds)):
        a, b = edges[c], edges[c + 1]
        if b - a > 1:
            rows = order[bounds[c] : bounds[c + 1]]
            q = np.exp(_log_softmax(at[rows] @ w["word_w"][a:b].T + w["word_b"][a:b]))
            q[np.arange(len(rows)), flat[rows] - a] -= 1
            g["word_w"][a:b], g["word_b"][a:b] = q.T @ at[rows] / n, q.sum(axis=0) / n
            back[rows] += q @ w["word_w"][a:b]
    upward = np.zeros_like(states)
    upward[live] = back / n
    pull = np.zeros(states.shape[1:], np.float32)
    into = np.zeros((len(ids), ids.shape[1], 3 * h), np.float32)
    for t in range(len(ids) - 1, -1, -1):
        state, r, z, new, held = tape[t]
        d_new = pull * (1 - z) * (1 - new * new)
        d_z = pull * (state - new) * z * (1 - z)
        d_r = d_new * held * r * (1 - r)
        into[t] = np.concatenate([d_r, d_z, d_new], axis=1)
        d_held = np.concatenate([d_r, d_z, d_new * r], axis=1)
        g["gates"] += state.T @ d_held
        pull = pull * z + d_held @ w["gates"].T + upward[t]
        pull[starts[t]] = 0
    order = np.argsort(flat, kind="stable")
    lead = np.flatnonzero(np.concatenate([[True], np.diff(flat[order]) != 0]))
    g["input"][flat[order][lead]] = np.add.reduceat(into[live][order], lead, axis=0)
    return g


def _adam(w, grads, moments, rate):
    moments["step"] = step = moments.get("step", 0) + 1
    scale = np.float32(rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
    for k, g in grads.items():
        m, v = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
        m += np.float32(0.1) * (g - m)
        v += np.float32(0.01) * (g * g - v)
        w[k] -= scale * m / (np.sqrt(v) + np.float32(1e-6))
