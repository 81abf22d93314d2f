"""A hierarchical navigable small-world graph over unit vectors, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SmallWorld:
    """`links[l, i]` are the neighbours of vector i on layer l (-1: none); layer 0 holds all vectors."""

    vectors: np.ndarray
    links: np.ndarray
    entry: int

    def beam(self, query: np.ndarray, start: np.ndarray, layer: int, width: int, reach: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """(positions, similarities) nearest to `query`, best first.

        The beam holds `width` vectors, and widens to hold every vector of similarity `reach` or more.
        """
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[start] = True
        ids, near = start, self.vectors[start] @ query
        fresh = np.ones(len(ids), dtype=bool)
        while fresh.any():
            found = self.links[layer, ids[fresh]].ravel()
            found = np.unique(found[found >= 0])
            found = found[~seen[found]]
            seen[found] = True
            fresh = np.concatenate([np.zeros(len(ids), dtype=bool), np.ones(len(found), dtype=bool)])
            ids, near = np.concatenate([ids, found]), np.concatenate([near, self.vectors[found] @ query])
            best = np.argsort(-near, kind="stable")[:width + int((near >= reach).sum())]
            ids, near, fresh = ids[best], near[best], fresh[best]
        return ids, near

    def search(self, query: np.ndarray, width: int, reach: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        at = np.array([self.entry])
        for layer in range(len(self.links) - 1, 0, -1):
            at = self.beam(query, at, layer, 4)[0]
        return self.beam(query, at, 0, width, reach)


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """At most `most` of `ids` (best first), those in different directions before those behind a closer one."""
    if len(ids) <= most:
        return ids
    among = vectors[ids]
    hidden = (np.tril(among @ among.T, -1) > near[:, None]).any(axis=1)
    return ids[np.argsort(hidden, kind="stable")[:most]]


def build(vectors: np.ndarray, degree: int = 16, width: int = 48) -> SmallWorld:
    """Insert all vectors in turn; each layer above the lowest holds one in `degree` of the one below."""
    n = len(vectors)
    layers = 1 + (-np.log(np.random.default_rng(5).random(n)) / np.log(degree)).astype(int)
    top = int(layers.max())
    graph = SmallWorld(vectors, np.full((top, n, 2 * degree), -1, dtype=np.int32), 0)
    height = int(layers[0])
    for k in range(1, n):
        at = np.array([graph.entry])
        for layer in range(height - 1, -1, -1):
            if layer >= layers[k]:
                at = graph.beam(vectors[k], at, layer, 4)[0]
                continue
            at, near = graph.beam(vectors[k], at, layer, width)
            chosen = _spread(vectors, at, near, degree)
            rows = graph.links[layer]
            rows[k, :len(chosen)] = chosen
            for other in chosen:
                room = np.flatnonzero(rows[other] < 0)
                if len(room):
                    rows[other, room[0]] = k
                    continue
                known = np.append(rows[other], k)
                near = vectors[known] @ vectors[other]
                order = np.argsort(-near, kind="stable")
                rows[other] = _spread(vectors, known[order], near[order], 2 * degree)
        if layers[k] > height:
            height, graph.entry = int(layers[k]), k
    return graph
