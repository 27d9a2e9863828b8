"""A small causal self-attention language model on subword ids, in numpy.

The ids are the ``n`` most frequent ones, then one for all others, an end and a
start.  The next id's probability is that of its class, given by self-attention
over the context, times its probability within the class after the id before.
Class logits start at the corpus's bigram distribution; training adds what the
attention sees beyond the last id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Tokens of a context window, and how far the next one starts; each token is scored once.
WINDOW = 64
STEP = 48
WIDTH = 16
CLASSES = 128
#: Windows that are computed together.
BATCH = 256
PAST = np.where(np.tril(np.ones((WINDOW, WINDOW), dtype=bool)), np.float32(0), np.float32(-1e9))


@dataclass
class Model:
    log_next: np.ndarray  # log of an id's probability within its class after another id
    log_class: np.ndarray  # log of a class's probability after an id
    class_of: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def of_bigrams(cls, following: np.ndarray, frequency: np.ndarray) -> Model:
        """An untrained model; ``following[a, b]`` is the probability of b after a."""
        n = following.shape[1]
        class_of = np.empty(n, dtype=np.int64)
        # The most frequent ids are classes of their own.
        own = CLASSES * 3 // 4
        class_of[np.argsort(-frequency, kind="stable")] = np.where(np.arange(n) < own, np.arange(n), own + np.arange(n) % (CLASSES - own))
        per_class = np.zeros((len(following), CLASSES))
        np.add.at(per_class.T, class_of, following.T)
        rng = np.random.default_rng(5)
        weights = {
            "token": rng.standard_normal((len(following), WIDTH)) * 0.3,
            "place": np.zeros((WINDOW, WINDOW)),
            "match": rng.standard_normal((WIDTH, WIDTH)) * 0.1,
            "out": np.zeros((2 * WIDTH, CLASSES)),
        }
        tiny = 1e-30  # classes that no id belongs to
        return cls(
            np.log(following / np.maximum(per_class[:, class_of], tiny) + tiny).astype(np.float32),
            np.log(per_class + tiny).astype(np.float32),
            class_of,
            {k: v.astype(np.float32) for k, v in weights.items()},
        )

    def attend(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Embeddings, projected embeddings, attention and what it gathers, for windows of ids."""
        w = self.weights
        x = w["token"][ids]
        q = x @ w["match"]
        a = q @ x.transpose(0, 2, 1) + (w["place"] + PAST)
        a -= a.max(axis=2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(axis=2, keepdims=True)
        return x, q, a, a @ x

    def seen(self, ids: np.ndarray, since: int) -> np.ndarray:
        """Embeddings and what attention gathers, for the places of windows from ``since`` on."""
        w = self.weights
        x = w["token"].take(ids, axis=0)
        own = x[:, since:]
        q = own.reshape(-1, WIDTH) @ w["match"]
        a = q.reshape(own.shape) @ x.transpose(0, 2, 1)
        a += (w["place"] + PAST)[since:]
        with np.errstate(over="ignore"):
            total = np.exp(a, out=a).reshape(-1, WINDOW) @ np.ones(WINDOW, dtype=np.float32)
        if (np.isfinite(total) & (total > 0)).all():
            h = a @ x / total.reshape(*own.shape[:2], 1)
        else:  # numbers too large for a plain sum
            h = self.attend(ids)[3][:, since:]
        return np.concatenate([own, h], axis=2)

    def log_classes(self, ids: np.ndarray, z: np.ndarray) -> np.ndarray:
        """Class logits after each id, with the log of their sum taken off."""
        logits = z @ self.weights["out"]
        logits += self.log_class[ids]
        top = logits.max(axis=1, keepdims=True)
        logits -= top + np.log(np.exp(logits - top) @ np.ones((CLASSES, 1), dtype=np.float32))
        return logits

    def log_of(self, ids: np.ndarray, z: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log of the probability of one class after each id."""
        logits = z @ self.weights["out"]
        logits += self.log_class.take(ids, axis=0)
        chosen = logits[np.arange(len(ids)), classes]
        with np.errstate(over="ignore"):
            total = np.exp(logits, out=logits) @ np.ones(CLASSES, dtype=np.float32)
        if not (np.isfinite(total) & (total > 0)).all():
            return self.log_classes(ids, z)[np.arange(len(ids)), classes]
        return chosen - np.log(total)

    def train(self, ids: np.ndarray, after: np.ndarray, rounds: int = 2, rate: float = 0.01) -> None:
        """Adam on windows of ids and of the ids after each; a negative one is padding."""
        w = self.weights
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        rng, step = np.random.default_rng(6), 0
        for _ in range(rounds):
            order = rng.permutation(len(ids))
            for at in range(0, len(ids), 64):
                some = order[at : at + 64]
                step += 1
                for k, slope in self._slopes(ids[some], after[some]).items():
                    first, second = moments[k]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    w[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def _slopes(self, ids: np.ndarray, after: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        now, then = ids.ravel(), after.ravel()
        x, q, a, h = self.attend(ids)
        z = np.concatenate([x, h], axis=2).reshape(-1, 2 * WIDTH)
        d = z @ w["out"]
        d += self.log_class.take(now, axis=0)
        d -= d.max(axis=1, keepdims=True)
        np.exp(d, out=d)
        real = np.flatnonzero(then >= 0)
        share = (then >= 0) / len(real)
        d *= (share / (d @ np.ones(CLASSES, dtype=d.dtype))).astype(d.dtype)[:, None]
        d[real, self.class_of[then[real]]] -= 1 / len(real)
        dz = (d @ w["out"].T).reshape(*ids.shape, 2 * WIDTH)
        dx, dh = dz[..., :WIDTH].copy(), dz[..., WIDTH:].copy()
        ds = dh @ x.transpose(0, 2, 1)
        ds -= (dh * h).sum(axis=2, keepdims=True)
        ds *= a
        dq = ds @ x
        dx += a.transpose(0, 2, 1) @ dh + ds.transpose(0, 2, 1) @ q + dq @ w["match"].T
        order = np.argsort(now, kind="stable")
        first = np.flatnonzero(np.diff(now[order], prepend=-1))
        token = np.zeros_like(w["token"])
        token[now[order[first]]] = np.add.reduceat(dx.reshape(-1, WIDTH)[order], first, axis=0)
        match = x.reshape(-1, WIDTH).T @ dq.reshape(-1, WIDTH)
        return {"token": token, "place": ds.sum(axis=0), "match": match, "out": z.T @ d}

    def score(self, texts: list[np.ndarray], start: int, end: int) -> np.ndarray:
        """Natural log of the probability of each text's ids and the end after them."""
        sizes = np.array([len(t) + 1 for t in texts])
        stops = np.cumsum(sizes)
        ids = np.concatenate([x for t in texts for x in ((start,), t)]).astype(np.int64)
        after = np.r_[ids[1:], end]
        after[stops - 1] = end
        counts = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
        text = np.repeat(np.arange(len(texts)), counts)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = (stops - sizes)[text] + turn * STEP
        total = np.zeros(len(texts))
        # The start of a later window only gives context: the one before has scored it.
        for since, group in ((0, np.flatnonzero(turn == 0)), (WINDOW - STEP, np.flatnonzero(turn > 0))):
            for at in range(0, len(group), BATCH):
                some = group[at : at + BATCH]
                place = first[some, None] + np.arange(WINDOW)
                scored = place[:, since:] < stops[text[some], None]
                z = self.seen(ids.take(place, mode="clip"), since)[scored]
                place = place[:, since:][scored]
                now, then = ids[place], after[place]
                found = self.log_of(now, z, self.class_of[then]) + self.log_next[now, then]
                total += np.bincount(np.repeat(text[some], scored.sum(axis=1)), found, minlength=len(texts))
        return total
