"""A gated recurrent network with class-factored output, in numpy.

The output softmax is split in two: the class of the next symbol, then the
symbol within its class. Long documents are read in windows; the hidden state
is carried from one window to the next, and gradients stay within a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 24
CLASSES = 48
PER_CLASS = 48
SYMBOLS = CLASSES * PER_CLASS
WINDOW = 32
SHAPES = {
    "into": (SYMBOLS, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "fresh": (HIDDEN, HIDDEN),
    "to_class": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
    "to_symbol": (CLASSES, HIDDEN, PER_CLASS), "symbol_bias": (CLASSES, PER_CLASS),
}
CUTS = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])


# Exponentials of numbers up to this size, and sums of them, are ordinary 32-bit floats.
SAFE = 80
# Weights that are moved at a time, so that all that is needed for them stays in the processor's cache.
BLOCK = 16384


def sigmoid(x: np.ndarray) -> None:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


def is_safe(weights: np.ndarray) -> bool:
    """Whether no output can exceed ``SAFE``: states lie between -1 and 1."""
    return bool(np.abs(weights).sum(axis=-2).max() < SAFE)


def softmax_at(x: np.ndarray, rows: np.ndarray, chosen: np.ndarray, safe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of one chosen entry per row, and the sums of the exponentials that ``x`` then holds."""
    if not safe:
        x -= x.max(axis=1, keepdims=True)
    found = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    return found - np.log(total), total


def softmax_error(x: np.ndarray, total: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the negative log-probability, from what ``softmax_at`` left in ``x``."""
    x *= (1 / total)[:, None]
    x[rows, chosen] -= 1
    return x


def first_weights(counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """Small random weights whose output starts as the symbols' frequencies."""
    flat = np.random.default_rng(seed).normal(0, 0.05, CUTS[-1]).astype(np.float32)
    own = named(flat)
    share = (counts + 0.5).reshape(CLASSES, PER_CLASS)
    own["class_bias"][:] = np.log(share.sum(axis=1) / share.sum())
    own["symbol_bias"][:] = np.log(share / share.sum(axis=1, keepdims=True))
    own["to_class"][:] = 0
    own["to_symbol"][:] = 0
    return flat


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights by name, as views of one flat array."""
    return {k: x.reshape(s) for (k, s), x in zip(SHAPES.items(), np.split(flat, CUTS[:-1]), strict=True)}


def by_part(x: np.ndarray) -> np.ndarray:
    """Columns for the update gate, the reset gate and the candidate as arrays of their own: (part, row, HIDDEN)."""
    return np.ascontiguousarray(x.reshape(len(x), -1, HIDDEN).swapaxes(0, 1))


def forward(w: dict[str, np.ndarray], h: np.ndarray, read: np.ndarray) -> list[np.ndarray]:
    """States, gates, candidates and reset old states of a window, each (time, text, ...), after the state ``h``.

    Gates are (gate, time, text, ...): the update gate comes first, then the reset gate."""
    states, keep = (np.empty((*read.shape, HIDDEN), np.float32) for _ in range(2))
    inputs, to_gates = by_part(w["into"]).take(read, axis=1), by_part(w["gates"])
    gates, fresh = inputs[:2], inputs[2]
    for t in range(len(read)):
        for gate, weights in zip(gates[:, t], to_gates, strict=True):
            gate += h @ weights
            sigmoid(gate)
        np.multiply(gates[1, t], h, out=keep[t])
        fresh[t] += keep[t] @ w["fresh"]
        np.tanh(fresh[t], out=fresh[t])
        np.subtract(fresh[t], h, out=states[t])
        states[t] *= gates[0, t]
        states[t] += h
        h = states[t]
    return [states, gates, fresh, keep]


def output(w: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray,
           slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target after its state; with ``slopes``, also adds up gradients and returns the states'."""
    order = np.argsort((targets // PER_CLASS).astype(np.int16), kind="stable")
    targets = targets[order]
    # The bias is one more weight, of a state that is always 1.
    states = np.concatenate([states[order], np.ones((len(order), 1), np.float32)], axis=1)
    to_class = np.concatenate([w["to_class"], w["class_bias"][None]])
    to_symbol = np.concatenate([w["to_symbol"], w["symbol_bias"][:, None]], axis=1)
    of_class, place = targets // PER_CLASS, targets % PER_CLASS
    rows = np.arange(len(targets))
    classes = states @ to_class
    (found, total), back = softmax_at(classes, rows, of_class, is_safe(to_class)), None
    if slopes is not None:
        error = softmax_error(classes, total, rows, of_class)
        slope = states.T @ error
        slopes["to_class"] += slope[:-1]
        slopes["class_bias"] += slope[-1]
        back = error @ w["to_class"].T
    safe = is_safe(to_symbol)
    ends = np.cumsum(np.bincount(of_class, minlength=CLASSES)).tolist()
    for c, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        if start == end:
            continue
        inside = states[start:end] @ to_symbol[c]
        spot = rows[:end - start], place[start:end]
        logs, total = softmax_at(inside, *spot, safe)
        found[start:end] += logs
        if slopes is not None:
            error = softmax_error(inside, total, *spot)
            slope = states[start:end].T @ error
            slopes["to_symbol"][c] += slope[:-1]
            slopes["symbol_bias"][c] += slope[-1]
            back[start:end] += error @ w["to_symbol"][c].T
    again = np.empty_like(order)
    again[order] = rows
    return found[again], None if back is None else back[again]


def windows(texts: list[np.ndarray], batch: int, size: int) -> Iterator[list[tuple]]:
    """Batches of texts of like length, each a list of windows: (text numbers, symbols read, symbols to predict).

    Each text starts after an end symbol (0) and ends with one. Arrays are
    (time, text); short texts leave a batch as soon as they are over, and -1
    marks places after a text's end.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), batch):
        chosen = order[at:at + batch]
        own = lengths[chosen]
        # One row of symbols for all texts of the batch, each after an end symbol, and one more at the very end.
        flat = np.concatenate([x for i in chosen for x in (np.zeros(1, np.int16), texts[i])] + [np.zeros(1, np.int16)])
        starts = np.cumsum(own + 1) - own - 1
        yield [window(chosen, flat, starts, own, start, min(size, int(own[0]) + 1 - start))
               for start in range(0, int(own[0]) + 1, size)]


def window(chosen: np.ndarray, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, start: int, size: int) -> tuple:
    """The part of a batch from symbol ``start`` on."""
    live = int((lengths >= start).sum())
    steps = np.arange(start, start + size)[:, None]
    at = np.minimum(starts[:live] + steps, len(flat) - 2)
    there = steps <= lengths[:live]
    # What follows a text's last symbol is the end symbol before the next text.
    return chosen[:live], np.where(there, flat[at], 0), np.where(there, flat[at + 1], -1)


def log_likelihood(flat: np.ndarray, texts: list[np.ndarray], batch: int = 512) -> np.ndarray:
    """Natural log-probability of each whole text, its end included."""
    w, total = named(flat), np.zeros(len(texts))
    for parts in windows(texts, batch, WINDOW):
        h = np.zeros((len(parts[0][0]), HIDDEN), np.float32)
        for chosen, read, goal in parts:
            states = forward(w, h[:len(chosen)], read)[0]
            h, there = states[-1], goal >= 0
            found, _ = output(w, states[there], goal[there])
            total += np.bincount(chosen[np.nonzero(there)[1]], found, minlength=len(texts))
    return total


class Trainer:
    """Weights that learn by truncated backpropagation through time, with Adam's moments."""

    def __init__(self, flat: np.ndarray, rate: float = 0.02) -> None:
        self.flat, self.rate, self.steps = flat.copy(), rate, 0
        self.slope, self.first, self.second = (np.zeros_like(flat) for _ in range(3))

    def learn(self, texts: list[np.ndarray], most: int = 512) -> None:
        """One pass over the texts. Batches come in mixed order, the windows of a batch in theirs.

        A batch holds up to ``most`` texts, and fewer when there would be less than 16 batches.
        """
        batch = int(np.clip(len(texts) // 16, 16, most))
        w, slopes = named(self.flat), named(self.slope)
        batches = list(windows(texts, batch, WINDOW)) if len(texts) else []
        for i in np.random.default_rng(3).permutation(len(batches)):
            h = np.zeros((len(batches[i][0][0]), HIDDEN), np.float32)
            for chosen, read, goal in batches[i]:
                self.slope[:] = 0
                h = backward(w, slopes, h[:len(chosen)], read, goal)
                self.move(int((goal >= 0).sum()))

    def move(self, n: int) -> None:
        """One step against the mean gradient of ``n`` symbols, of length 1 at most."""
        slope = self.slope
        slope /= max(1, n)
        slope *= min(1.0, 1.0 / (float(np.sqrt(slope @ slope)) + 1e-9))
        self.steps += 1
        rate, share = np.float32(self.rate / (1 - 0.9 ** self.steps)), np.float32(1 - 0.99 ** self.steps)
        for at in range(0, len(slope), BLOCK):
            part, first, second, flat = (x[at:at + BLOCK] for x in (slope, self.first, self.second, self.flat))
            first += 0.1 * (part - first)
            second += 0.01 * (part * part - second)
            scale = np.sqrt(second / share)
            scale += 1e-6
            flat -= rate * first / scale


def backward(w: dict[str, np.ndarray], slopes: dict[str, np.ndarray], h: np.ndarray, read: np.ndarray,
             goal: np.ndarray) -> np.ndarray:
    """Add the gradients of one window to ``slopes`` and return the last state."""
    states, gates, fresh, keep = forward(w, h, read)
    there = goal >= 0
    back = np.zeros_like(states)
    back[there] = output(w, states[there], goal[there], slopes)[1]
    before = np.concatenate([h[None], states[:-1]])
    later = np.zeros_like(h)
    inward = np.empty((3, *goal.shape, HIDDEN), np.float32)
    from_gates, from_fresh = by_part(w["gates"]).swapaxes(1, 2), w["fresh"].T
    for t in range(len(goal) - 1, -1, -1):
        (update, reset), (d_update, d_reset, d_fresh) = gates[:, t], inward[:, t]
        later += back[t]
        moved = later * update
        np.multiply(fresh[t], fresh[t], out=d_fresh)
        np.subtract(1, d_fresh, out=d_fresh)
        d_fresh *= moved
        d_keep = d_fresh @ from_fresh
        np.subtract(fresh[t], before[t], out=d_update)
        d_update *= moved
        d_update *= 1 - update
        np.multiply(d_keep, keep[t], out=d_reset)
        d_reset *= 1 - reset
        later -= moved
        d_keep *= reset
        later += d_keep
        later += d_update @ from_gates[0]
        later += d_reset @ from_gates[1]
    flat = inward.reshape(3, -1, HIDDEN)
    slopes["fresh"] += keep.reshape(-1, HIDDEN).T @ flat[2]
    slopes["gates"] += np.hstack(before.reshape(-1, HIDDEN).T @ flat[:2])
    # Sum the rows of each symbol: sorted, they are stretches.
    order = np.argsort(read.ravel().astype(np.int16), kind="stable")
    symbols = read.ravel()[order]
    heads = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    slopes["into"][symbols[heads]] += np.hstack([np.add.reduceat(part[order], heads) for part in flat])
    return states[-1]
