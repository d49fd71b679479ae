"""A character-level bidirectional LSTM with CRF transitions, trained and run with numpy.

It labels every character of a window with a tag.  Texts longer than a window are covered by
overlapping ones; their scores are blended and one best path is decoded over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 20
#: Code points below 128 stand for themselves; others are letters, digits or anything else.
_LETTER, _DIGIT, _OTHER, _PAD = 128, 129, 130, 0
N_CHARS = 131
_ONE_HOT = np.eye(N_CHARS, dtype=np.float32)


def encoded(text: str) -> np.ndarray:
    """The input symbol of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if points.size and points.max() > 127:
        wide = [_LETTER if c.isalpha() else _DIGIT if c.isdigit() else _OTHER for c in text if ord(c) > 127]
        points = points.copy()
        points[points > 127] = wide
    return points.astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _lstm(w: dict, side: str, chars: np.ndarray, trace: bool = False):
    """Hidden states (windows, places, HIDDEN) of one direction, and what the gradient needs."""
    n, length = chars.shape
    h = np.zeros((n, HIDDEN), np.float32)
    c = np.zeros((n, HIDDEN), np.float32)
    out = np.empty((length, n, HIDDEN), np.float32)
    steps = []
    for t in range(length):
        z = w[f"in_{side}"][chars[:, t]] + h @ w[f"own_{side}"]
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        before, before_h = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = out[t] = o * squashed
        if trace:
            steps.append((before_h, before, gates, new, squashed))
    return out.transpose(1, 0, 2), steps


def _lstm_gradient(w: dict, side: str, chars: np.ndarray, steps: list, d_out: np.ndarray, grad: dict) -> None:
    n, length = chars.shape
    dh = np.zeros((n, HIDDEN), np.float32)
    dc = np.zeros((n, HIDDEN), np.float32)
    for t in reversed(range(length)):
        before_h, before, gates, new, squashed = steps[t]
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        dh = dh + d_out[:, t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - new**2)], axis=1)
        grad[f"in_{side}"] += _ONE_HOT[chars[:, t]].T @ dz
        grad[f"own_{side}"] += before_h.T @ dz
        dh, dc = dz @ w[f"own_{side}"].T, dc * f


#: Characters, padding included, of texts that are decoded together.
TOGETHER = 1 << 18


@dataclass
class CharTagger:
    """The weights of a trained tagger."""

    weights: dict[str, np.ndarray]

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """The score of each tag at each place of each window."""
        w = self.weights
        ahead, _ = _lstm(w, "ahead", chars)
        back, _ = _lstm(w, "back", chars[:, ::-1])
        return np.concatenate([ahead, back[:, ::-1]], axis=2) @ w["out"] + w["bias"]

    def tags(self, texts: list[np.ndarray], window: int, batch: int = 1024) -> list[np.ndarray]:
        """The best tag path of every encoded text, whatever its length.

        Windows overlap by half.  Where two cover a character their scores are
        averaged with weights that fall towards the edges, so each window counts most where it has seen both
        sides; the transitions then bind the whole text together.
        """
        step = window // 2
        starts = [np.arange(0, max(1, len(t) - step), step) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        at = np.concatenate(starts) if starts else np.zeros(0, int)
        weight = np.minimum(np.arange(1, window + 1), np.arange(window, 0, -1)).astype(np.float32)[:, None]
        n_tags = len(self.weights["bias"])
        sums = [np.zeros((len(t) + window, n_tags), np.float32) for t in texts]
        total = [np.zeros((len(t) + window, 1), np.float32) for t in texts]
        for first in range(0, len(at), batch):
            chars = np.full((min(batch, len(at) - first), window), _PAD, np.int16)
            for row, (k, a) in enumerate(zip(owner[first:first + batch], at[first:first + batch])):
                part = texts[k][a:a + window]
                chars[row, :len(part)] = part
            for row, found in enumerate(self.scores(chars)):
                k, a = owner[first + row], at[first + row]
                sums[k][a:a + window] += found * weight
                total[k][a:a + window] += weight
        blended = [s[:len(t)] / n[:len(t)] for s, n, t in zip(sums, total, texts)]
        out: list[np.ndarray] = [np.zeros(0, int)] * len(texts)
        by_length = sorted((k for k in range(len(texts)) if len(texts[k])), key=lambda k: len(texts[k]))
        while by_length:
            # Texts decoded together are padded to the longest: a very long one takes up no more room than it needs itself.
            n = 1
            while n < len(by_length) and (n + 1) * len(texts[by_length[n]]) <= TOGETHER:
                n += 1
            group, by_length = by_length[:n], by_length[n:]
            for k, path in zip(group, self._best_paths([blended[k] for k in group])):
                out[k] = path
        return out

    def _best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi decoding of several texts side by side."""
        length, moves = max(map(len, scores)), self.weights["moves"]
        padded = np.zeros((len(scores), length, len(moves)), np.float32)
        for row, s in enumerate(scores):
            padded[row, :len(s)] = s
        best, came = padded[:, 0], np.zeros((length, len(scores), len(moves)), np.int8)
        ends = {len(s) - 1: [] for s in scores}
        for row, s in enumerate(scores):
            ends[len(s) - 1].append(row)
        last = np.zeros(len(scores), int)
        for t in range(length):
            if t:
                ways = best[:, :, None] + moves
                came[t] = ways.argmax(axis=1)
                best = ways.max(axis=1) + padded[:, t]
            for row in ends.get(t, ()):
                last[row] = best[row].argmax()
        paths = []
        for row, s in enumerate(scores):
            path = np.empty(len(s), int)
            path[-1] = last[row]
            for t in range(len(s) - 1, 0, -1):
                path[t - 1] = came[t, row, path[t]]
            paths.append(path)
        return paths


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient of the mean negative log-likelihood in the scores and transitions, and its value."""
    n, length, k = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
    for t in range(length - 2, -1, -1):
        back[:, t] = _log_sum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)
    d_scores = np.exp(ahead + back - total[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None])
    d_moves = pairs.sum(axis=(0, 1))
    rows, places = np.arange(n)[:, None], np.arange(length)
    gold = scores[rows, places, tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
    d_scores[rows, places, tags] -= 1
    np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
    return d_scores / n, d_moves / n, float(total.sum() - gold) / n


def train(chars: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 300, batch: int = 96, rate: float = 0.02,
          seed: int = 0) -> CharTagger:
    """Fit a tagger to windows of encoded characters and their tags, both (windows, places), with Adam."""
    random = np.random.default_rng(seed)
    w = {"out": random.normal(0, 0.2, (2 * HIDDEN, n_tags)), "bias": np.zeros(n_tags), "moves": np.zeros((n_tags, n_tags))}
    for side in ("ahead", "back"):
        w[f"in_{side}"] = random.normal(0, 0.3, (N_CHARS, 4 * HIDDEN))
        w[f"in_{side}"][:, HIDDEN:2 * HIDDEN] += 1
        w[f"own_{side}"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
    w = {k: v.astype(np.float32) for k, v in w.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = random.integers(0, len(chars), batch)
        x, y = chars[rows], tags[rows]
        ahead, steps_ahead = _lstm(w, "ahead", x, trace=True)
        back, steps_back = _lstm(w, "back", x[:, ::-1], trace=True)
        both = np.concatenate([ahead, back[:, ::-1]], axis=2)
        d_scores, d_moves, _ = _crf_gradient(both @ w["out"] + w["bias"], w["moves"], y)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["moves"] += d_moves
        grad["out"] += np.einsum("nth,ntk->hk", both, d_scores)
        grad["bias"] += d_scores.sum(axis=(0, 1))
        d_both = d_scores @ w["out"].T
        _lstm_gradient(w, "ahead", x, steps_ahead, d_both[:, :, :HIDDEN], grad)
        _lstm_gradient(w, "back", x[:, ::-1], steps_back, d_both[:, ::-1, HIDDEN:], grad)
        norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
        pace = rate * min(1.0, 2.0 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            g = g * min(1.0, 5.0 / (norm + 1e-6))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g**2
            w[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
    return CharTagger(w)
