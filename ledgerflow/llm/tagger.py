"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHARACTERS = 131


def _codes(text: str) -> np.ndarray:
    """ASCII characters as they are; other letters, other white space and the rest as one each."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    for i in np.flatnonzero(points > 127):
        c = chr(points[i])
        points[i] = 128 if c.isalpha() else 129 if c.isspace() else 130
    return points


def _batch(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows padded to one length, time first, and which places are real."""
    width = max(map(len, rows))
    out, real = np.zeros((width, len(rows)), np.int64), np.zeros((width, len(rows)), bool)
    for i, r in enumerate(rows):
        out[:len(r), i], real[:len(r), i] = r, True
    return out, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class CharTagger:
    """Parameters: for each direction an input table and a recurrent matrix; output weights; transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, n_tags: int, hidden: int, seed: int = 0) -> CharTagger:
        rng, w = np.random.default_rng(seed), {}
        for side in ("ahead", "back"):
            w[f"in_{side}"] = rng.normal(0, 0.3, (CHARACTERS, 4 * hidden)).astype(np.float32)
            w[f"in_{side}"][:, hidden:2 * hidden] += 1  # remember by default
            w[f"re_{side}"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden)).astype(np.float32)
        w["out"] = rng.normal(0, 0.1, (2 * hidden + 1, n_tags)).astype(np.float32)
        w["next"] = np.zeros((n_tags, n_tags), np.float32)
        return cls(w)

    def _lstm(self, x: np.ndarray, real: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        table, u = self.weights[f"in_{side}"], self.weights[f"re_{side}"]
        n = u.shape[0]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out, kept = np.zeros((*x.shape, n), np.float32), []
        for t in range(len(x)) if side == "ahead" else reversed(range(len(x))):
            z = table[x[t]] + h @ u
            gates, g = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            on = real[t][:, None]
            before, h_before = c, h
            c = (f * c + i * g) * on
            s = np.tanh(c)
            h = o * s
            out[t] = h
            kept.append((t, on, gates, g, before, s, h_before))
        return out, kept

    def _lstm_back(self, x: np.ndarray, side: str, kept: list, pull: np.ndarray, grad: dict[str, np.ndarray]) -> None:
        u = self.weights[f"re_{side}"]
        n = u.shape[0]
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t, on, gates, g, before, s, h_before in reversed(kept):
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            dh = dh + pull[t]
            dc = (dc + dh * o * (1 - s ** 2)) * on
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * s * o * (1 - o) * on,
                                 dc * i * (1 - g ** 2)], 1)
            np.add.at(grad[f"in_{side}"], x[t], dz)
            grad[f"re_{side}"] += h_before.T @ dz
            dh, dc = dz @ u.T, dc * f

    def _scores(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_a = self._lstm(x, real, "ahead")
        back, kept_b = self._lstm(x, real, "back")
        both = np.concatenate([ahead, back, np.ones((*x.shape, 1), np.float32)], 2)
        return both @ self.weights["out"], both, kept_a, kept_b

    def loss(self, x: np.ndarray, real: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags, and its gradient."""
        scores, both, kept_a, kept_b = self._scores(x, real)
        step, (length, n, k) = self.weights["next"], scores.shape
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            new = _log_sum(alpha[t - 1][:, :, None] + step, 1) + scores[t]
            alpha[t] = np.where(real[t][:, None], new, alpha[t - 1])
        for t in range(length - 2, -1, -1):
            new = _log_sum(step + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
            beta[t] = np.where(real[t + 1][:, None], new, beta[t + 1])
        total = _log_sum(alpha[-1], 1)
        pull = np.exp(alpha + beta - total[None, :, None]) * real[:, :, None]
        grad = {name: np.zeros_like(w) for name, w in self.weights.items()}
        pairs = real[1:, :, None, None]
        joint = np.exp(alpha[:-1, :, :, None] + step + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None])
        grad["next"] += (joint * pairs).sum((0, 1))
        np.subtract.at(grad["next"], (tags[:-1][real[1:]], tags[1:][real[1:]]), 1)
        rows = np.arange(n)
        gold = np.zeros(n)
        for t in range(length):
            gold += scores[t, rows, tags[t]] * real[t] + (step[tags[t - 1], tags[t]] * real[t] if t else 0)
            pull[t, rows, tags[t]] -= real[t]
        pull = (pull / n).astype(np.float32)
        grad["next"] /= n
        grad["out"] = both.reshape(-1, both.shape[2]).T @ pull.reshape(-1, k)
        down = pull @ self.weights["out"].T
        hidden = (both.shape[2] - 1) // 2
        self._lstm_back(x, "ahead", kept_a, down[:, :, :hidden], grad)
        self._lstm_back(x, "back", kept_b, down[:, :, hidden:2 * hidden], grad)
        return float((total - gold).mean()), grad

    @classmethod
    def train(cls, texts: list[str], tags: list[np.ndarray], n_tags: int, hidden: int = 16, epochs: int = 8,
              rate: float = 0.01, batch: int = 48, most_steps: int = 240) -> CharTagger:
        """Fit to texts with a tag for each character, by Adam steps over shuffled batches."""
        model, rng = cls.new(n_tags, hidden), np.random.default_rng(0)
        rows = [(_codes(t), np.asarray(g)) for t, g in zip(texts, tags) if t]
        mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
        square = {k: np.zeros_like(w) for k, w in model.weights.items()}
        steps = min(most_steps, epochs * -(-len(rows) // batch))
        order: list[int] = []
        for step in range(1, steps + 1):
            if len(order) < batch:
                order += rng.permutation(len(rows)).tolist()
            chosen, order = order[:batch], order[batch:]
            x, real = _batch([rows[i][0] for i in chosen])
            _, grad = model.loss(x, real, _batch([rows[i][1] for i in chosen])[0])
            size = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, w in model.weights.items():
                g = np.clip(grad[k], -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                w -= (size * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return model

    def tag(self, texts: list[str], width: int = 96, together: int = 256) -> list[np.ndarray]:
        """The tags of every character of each text.

        Texts are read in windows that overlap by half. Where two overlap, the
        one with more context on both sides of a character counts more, and one
        best path of tags is then found through the whole text.
        """
        codes = [_codes(t) for t in texts]
        scores = [np.zeros((len(c), self.weights["next"].shape[0]), np.float32) for c in codes]
        weight = [np.zeros((len(c), 1), np.float32) for c in codes]
        windows = [(i, a) for i, c in enumerate(codes) for a in range(0, max(1, len(c) - width // 2), width // 2) if len(c)]
        windows.sort(key=lambda w: min(width, len(codes[w[0]]) - w[1]))
        for k in range(0, len(windows), together):
            own = windows[k:k + together]
            found = self._scores(*_batch([codes[i][a:a + width] for i, a in own]))[0]
            for j, (i, a) in enumerate(own):
                n = min(width, len(codes[i]) - a)
                before = np.arange(n) if a else np.full(n, n)
                after = np.arange(n)[::-1] if a + n < len(codes[i]) else np.full(n, n)
                inner = 1 + np.minimum(before, after)[:, None]
                scores[i][a:a + n] += found[:n, j] * inner
                weight[i][a:a + n] += inner
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        by_length = sorted((i for i, c in enumerate(codes) if len(c)), key=lambda i: len(codes[i]))
        for k in range(0, len(by_length), together):
            own = by_length[k:k + together]
            for i, path in zip(own, self._best_paths([scores[i] / weight[i] for i in own])):
                out[i] = path
        return out

    def _best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        step, length = self.weights["next"], max(map(len, scores))
        best = np.zeros((len(scores), len(step)), np.float32)
        came = np.tile(np.arange(len(step), dtype=np.int8), (length, len(scores), 1))
        for t in range(length):
            live = [i for i, s in enumerate(scores) if len(s) > t] if len(scores[0]) <= t else slice(None)
            now = np.stack([s[t] for s in scores if len(s) > t])
            if t:
                way = best[live][:, :, None] + step
                came[t, live] = way.argmax(1)
                now = now + way.max(1)
            best[live] = now
        tag, rows = best.argmax(1), np.arange(len(scores))
        path = np.zeros((length, len(scores)), np.int64)
        for t in range(length - 1, -1, -1):
            path[t] = tag
            tag = came[t, rows, tag]
        return [path[:len(s), i] for i, s in enumerate(scores)]
