"""A navigable small-world graph in layers, over the unit vectors of one shard.

Layer 0 holds all vectors, each higher layer the first sixteenth of the one below.
Searches walk down from the top; many queries walk at once, as array operations.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.session import ship_by_value

WIDTH, THINNING, TOP = 24, 16, 64  # links of a node; nodes below for each above; nodes in the top layer at most


class SmallWorld:
    """Vectors and, for each layer, the links of its nodes (padded with -1)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that each query reaches in a layer, best first, and their cosines."""
        n = len(queries)
        ids = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), -2.0, np.float32)
        ids[:, 0], near[:, 0] = entry, np.einsum("ij,ij->i", self.vectors[entry], queries)
        open_ = np.zeros((n, beam), bool)
        open_[:, 0] = True
        seen = np.zeros((n, len(links)), bool)
        seen[np.arange(n), entry] = True
        active = np.arange(n)
        while len(active):
            best = open_[active].argmax(axis=1)
            open_[active, best] = False
            found = links[ids[active, best]]
            fresh = (found >= 0) & ~seen[active[:, None], found]
            row, col = np.nonzero(fresh)
            seen[active[row], found[row, col]] = True
            cosine = np.full(found.shape, -2.0, np.float32)
            cosine[row, col] = np.einsum("ij,ij->i", self.vectors[found[row, col]], queries[active[row]])
            better = (cosine > near[active, -1:]).any(axis=1)
            at = active[better]
            if len(at):
                all_near = np.concatenate([near[at], cosine[better]], axis=1)
                order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
                near[at] = np.take_along_axis(all_near, order, 1)
                ids[at] = np.take_along_axis(np.concatenate([ids[at], found[better]], axis=1), order, 1)
                open_[at] = np.take_along_axis(np.concatenate([open_[at], fresh[better]], axis=1), order, 1) & (near[at] > -2)
            active = active[open_[active].any(axis=1)]
        ids[near <= -2] = -1
        return ids, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Approximately nearest nodes of each query (-1: none left), best first, and their cosines."""
        entry = np.zeros(len(queries), np.int32)
        for links in self.layers[:0:-1]:
            entry = self._walk(links, queries, entry, 8)[0][:, 0]
        return self._walk(self.layers[0], queries, entry, beam)

    def _spread(self, near: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` links for each row of candidates, best first: those that no closer link stands before."""
        order = np.argsort(-near, axis=1, kind="stable")
        near, ids = np.take_along_axis(near, order, 1), np.take_along_axis(ids, order, 1)
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        keep = ids >= 0
        for j in range(1, ids.shape[1]):
            keep[:, j] &= ~((between[:, j, :j] > near[:, j, None]) & keep[:, :j]).any(axis=1)
        rank = np.where(ids < 0, 2, np.where(keep, 0, 1))
        first = np.argsort(rank, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(ids, first, 1)

    def _insert(self, links: np.ndarray, start: int, end: int, upper: list[np.ndarray], beam: int) -> None:
        """Link the vectors ``start`` to ``end`` with those before them and with each other."""
        new = self.vectors[start:end]
        among = new @ new.T
        np.fill_diagonal(among, -2)
        k = min(16, len(new))
        close = np.argpartition(-among, k - 1, axis=1)[:, :k]
        near, ids = np.take_along_axis(among, close, 1), np.where(np.take_along_axis(among, close, 1) > -2, close + start, -1)
        if start:
            far = SmallWorld(self.vectors, [links[:start], *upper]).search(new, beam)
            ids, near = np.concatenate([far[0], ids], axis=1), np.concatenate([far[1], near], axis=1)
        for at in range(0, len(new), 512):
            links[start + at:start + min(at + 512, len(new)), :] = self._padded(self._spread(near[at:at + 512], ids[at:at + 512], links.shape[1] // 2), links.shape[1])
        source, col = np.nonzero(links[start:end] >= 0)
        target = links[start:end][source, col]
        cosine = np.einsum("ij,ij->i", new[source], self.vectors[target])
        order = np.lexsort((-cosine, target))
        source, target, cosine = source[order] + start, target[order], cosine[order]
        nodes, first, n = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, n)
        some = place < 16
        offered = np.full((len(nodes), 16), -1, links.dtype)
        offered[np.repeat(np.arange(len(nodes)), n)[some], place[some]] = source[some]
        for at in range(0, len(nodes), 512):
            mine = nodes[at:at + 512]
            both = np.concatenate([links[mine], offered[at:at + 512]], axis=1)
            both[:, links.shape[1]:][(both[:, links.shape[1]:, None] == links[mine][:, None]).any(axis=2)] = -1
            value = np.where(both >= 0, np.einsum("ijk,ik->ij", self.vectors[both], self.vectors[mine]), -2)
            links[mine] = self._padded(self._spread(value, both, links.shape[1]), links.shape[1])

    @staticmethod
    def _padded(ids: np.ndarray, width: int) -> np.ndarray:
        return np.pad(ids, ((0, 0), (0, width - ids.shape[1])), constant_values=-1)

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48) -> SmallWorld:
        """Build the layers from the top down; ``vectors`` are in random order."""
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(-(-sizes[-1] // THINNING))
        graph, upper = cls(vectors, []), []
        for size in reversed(sizes):
            links = np.full((size, WIDTH), -1, np.int32)
            done = len(upper[0]) if upper else 0
            if upper:
                links[:done] = upper[0]
            while done < size:
                end = min(size, done + max(TOP, min(done, 1024)))
                graph._insert(links, done, end, upper, beam)
                done = end
            upper = [links, *upper]
        graph.layers = upper
        return graph


ship_by_value(__name__)
