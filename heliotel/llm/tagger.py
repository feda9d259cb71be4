"""A character-level bidirectional LSTM with CRF transitions, in NumPy."""

from typing import NamedTuple

import numpy as np

CHARACTERS, HIDDEN = 130, 20


def character_ids(text: str) -> np.ndarray:
    """1 + code for ASCII, one id for all others; 0 is padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, codes + 1, 129).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _run(ids: np.ndarray, inputs: np.ndarray, loops: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States of one direction for characters (time, window)."""
    h = c = np.zeros((ids.shape[1], len(loops)))
    out = np.empty((*ids.shape, len(loops)))
    for t, now in enumerate(ids):
        z = inputs[now] + h @ loops
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        enter, keep, leave = np.split(gates, 3, 1)
        before, c = (h, c), keep * c + enter * new
        h = out[t] = leave * np.tanh(c)
        if kept is not None:
            kept.append((before, enter, keep, leave, new, c))
    return out


def _run_back(ids: np.ndarray, slope: np.ndarray, loops: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and loops, given those of the states."""
    d_inputs, d_loops = np.zeros((CHARACTERS, 4 * HIDDEN)), np.zeros_like(loops)
    dh = dc = np.zeros(slope.shape[1:])
    for t in range(len(ids) - 1, -1, -1):
        (h, c0), enter, keep, leave, new, c = kept[t]
        dh, lit = dh + slope[t], np.tanh(c)
        dc = dc + dh * leave * (1 - lit ** 2)
        dz = np.hstack([dc * new * enter * (1 - enter), dc * c0 * keep * (1 - keep), dh * lit * leave * (1 - leave), dc * enter * (1 - new ** 2)])
        np.add.at(d_inputs, ids[t], dz)
        d_loops += h.T @ dz
        dh, dc = dz @ loops.T, dc * keep
    return d_inputs, d_loops


class Tagger(NamedTuple):
    """Inputs and loops of both directions, the output layer, and the scores of moving from tag to tag."""

    weights: list

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """Score of every tag for characters (time, window)."""
        u, w, u2, w2, v, b, _ = self.weights
        return np.concatenate([_run(ids, u, w), _run(ids[::-1], u2, w2)[::-1]], 2) @ v + b

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags for scores (time, text, tag)."""
        moves, best, back = self.weights[6], scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + moves
            back.append(paths.argmax(1))
            best = paths.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1])


def _crf_slopes(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log likelihood of ``tags``, by the forward-backward rule."""
    ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
    for now in scores[1:]:
        ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + now)
    for after in scores[:0:-1]:
        behind.append(_log_sum(moves + (behind[-1] + after)[:, None, :], 2))
    ahead, behind = np.stack(ahead), np.stack(behind[::-1])
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[:, None])
    joint = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
    d_moves = joint.sum((0, 1))
    np.add.at(d_moves, (tags[:-1], tags[1:]), -1)
    d_scores[np.arange(len(tags))[:, None], np.arange(tags.shape[1]), tags] -= 1
    return d_scores / tags.shape[1], d_moves / tags.shape[1]


def train(ids: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 300, batch: int = 48) -> Tagger:
    """Fit by Adam to windows (window, time) of characters and their tags."""
    draw = np.random.default_rng(13)
    side = lambda: [draw.normal(0, 0.2, (CHARACTERS, 4 * HIDDEN)), draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN))]
    weights = [*side(), *side(), draw.normal(0, 0.2, (2 * HIDDEN, n_tags)), np.zeros(n_tags), np.zeros((n_tags, n_tags))]
    for inputs in (weights[0], weights[2]):
        inputs[:, HIDDEN:2 * HIDDEN] += 1  # remember by default
    moment, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(ids) else 1):
        rows = draw.integers(0, len(ids), batch)
        x, y, one, two = ids[rows].T, tags[rows].T, [], []
        u, w, u2, w2, v, b, moves = weights
        states = np.concatenate([_run(x, u, w, one), _run(x[::-1], u2, w2, two)[::-1]], 2)
        d_scores, d_moves = _crf_slopes(states @ v + b, y, moves)
        d_states = d_scores @ v.T
        slopes = [*_run_back(x, d_states[:, :, :HIDDEN], w, one), *_run_back(x[::-1], d_states[::-1, :, HIDDEN:], w2, two),
                  np.tensordot(states, d_scores, ((0, 1), (0, 1))), d_scores.sum((0, 1)), d_moves]
        size = np.sqrt(sum((s ** 2).sum() for s in slopes))
        for k, slope in enumerate(slopes):
            slope = slope / max(size / 5, 1)
            moment[k] += 0.1 * (slope - moment[k])
            power[k] += 0.001 * (slope ** 2 - power[k])
            weights[k] -= 0.01 * moment[k] / (1 - 0.9 ** step) / (np.sqrt(power[k] / (1 - 0.999 ** step)) + 1e-8)
    return Tagger(weights)
