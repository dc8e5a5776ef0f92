"""A small convolutional text classifier in numpy.

Every position of a text has one or more ids, whose embeddings are summed.
Filters of several widths run over the positions, each keeps its strongest
response in the text (max pooling), and a linear layer weighs these. Texts of
any length are handled whole; many texts are laid end to end and computed at once.
"""

from __future__ import annotations

import numpy as np


def pack(ids: np.ndarray, counts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts end to end with ``gap`` blank positions after each; also gives where each text starts."""
    starts = np.cumsum(np.concatenate(([0], counts[:-1] + gap))) if len(counts) else np.empty(0, np.int64)
    out = np.zeros((int(counts.sum()) + gap * len(counts), ids.shape[1]), dtype=np.int32)
    place = np.arange(len(ids)) + gap * np.repeat(np.arange(len(counts)), counts)
    out[place] = ids
    return out, starts.astype(np.int64)


class TextConvNet:
    """Ids run from 1 to ``vocabulary`` - 1; 0 is blank."""

    def __init__(self, vocabulary: int, dims: int = 16, widths: tuple[int, ...] = (1, 2, 3), filters: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.widths, self.filters = widths, filters
        self.embedding = draw(vocabulary, dims)
        self.embedding[0] = 0
        self.kernels = [draw(w, dims, filters) for w in widths]
        self.bias = np.zeros(filters * len(widths), dtype=np.float32)
        self.out = np.abs(draw(filters * len(widths))) * np.resize([1, -1], filters * len(widths)).astype(np.float32)
        self.offset = np.zeros(1, dtype=np.float32)

    def _responses(self, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        x = self.embedding[ids[:, 0]]
        for column in range(1, ids.shape[1]):
            x += self.embedding[ids[:, column]]
        maps = []
        for w, kernel in zip(self.widths, self.kernels):
            total = x @ kernel[0]
            for k in range(1, w):
                total[:-k] += x[k:] @ kernel[k]
            maps.append(total)
        return x, maps

    def logits(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for texts given as all their positions' ids and their lengths."""
        if not len(counts):
            return np.zeros(0)
        packed, starts = pack(ids, counts, max(self.widths))
        _, maps = self._responses(packed)
        bounds = np.stack([starts, starts + np.maximum(counts, 1)], axis=1).ravel()
        top = np.concatenate([np.maximum.reduceat(m, bounds, axis=0)[::2] for m in maps], axis=1)
        return np.maximum(top + self.bias, 0) @ self.out + self.offset[0]

    def fit(self, ids: np.ndarray, counts: np.ndarray, labels: np.ndarray, examples: int = 30_000, batch: int = 32,
            rate: float = 0.1, least_texts: int = 3, drop: float = 0.5, seed: int = 9) -> "TextConvNet":
        """Minimise the log loss, both labels weighing the same, with Adagrad over seeded batches.

        The texts are gone through 4 to 40 times, so that about ``examples`` are seen. Two things keep the network from learning single texts by heart: ids found in fewer than ``least_texts``
        texts stay blank, and a share ``drop`` of all positions is blanked at random in training.
        """
        rng = np.random.default_rng(seed)
        first = np.concatenate(([0], np.cumsum(counts)))
        owner = np.repeat(np.arange(len(counts)), counts)
        pairs = np.unique((ids.astype(np.int64) * len(counts) + owner[:, None]).ravel())
        known = np.bincount(pairs // max(1, len(counts)), minlength=len(self.embedding)) >= least_texts
        known[0] = False
        self.embedding[~known] = 0
        weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
        dense = [*self.kernels, self.bias, self.out, self.offset]
        squares = [np.full_like(p, 1e-3) for p in dense]
        seen = np.full(len(self.embedding), 1e-3, dtype=np.float32)
        for _ in range(min(40, max(4, -(-examples // max(1, len(counts)))))):
            order = rng.permutation(len(counts))
            for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
                packed, starts = pack(np.concatenate([ids[first[r]:first[r + 1]] for r in rows]), counts[rows], max(self.widths))
                packed[rng.random(len(packed)) < drop] = 0
                x, maps = self._responses(packed)
                ends = starts + np.maximum(counts[rows], 1)
                places = [np.stack([m[s:e].argmax(axis=0) + s for s, e in zip(starts, ends)]) for m in maps]
                top = np.concatenate([np.take_along_axis(m, p, axis=0) for m, p in zip(maps, places)], axis=1) + self.bias
                active = np.maximum(top, 0)
                chance = 1 / (1 + np.exp(-np.clip(active @ self.out + self.offset[0], -30, 30)))
                error = ((chance - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
                back = error[:, None] * self.out * (top > 0)
                grads, touched, moves = [], [], []
                for i, (kernel, place) in enumerate(zip(self.kernels, places)):
                    g = back[:, i * self.filters:(i + 1) * self.filters]
                    grads.append(np.stack([np.einsum("bf,bfd->df", g, x[place + k]) for k in range(len(kernel))]))
                    for k in range(len(kernel)):
                        move = g[:, :, None] * kernel[k].T
                        for column in range(ids.shape[1]):
                            touched.append(packed[place + k, column].ravel())
                            moves.append(move.reshape(-1, move.shape[-1]))
                grads += [back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
                for p, square, grad in zip(dense, squares, grads):
                    square += grad * grad
                    p -= rate * grad / np.sqrt(square)
                used, at = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(used), x.shape[1]), dtype=np.float32)
                np.add.at(total, at, np.concatenate(moves))
                seen[used] += (total * total).mean(axis=1)
                self.embedding[used] -= rate * total / np.sqrt(seen[used])[:, None]
                self.embedding[used[~known[used]]] = 0
        return self
