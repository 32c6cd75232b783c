"""A hierarchical navigable small-world graph over unit vectors, searched in batches.

The lowest layer links all vectors, every higher one a random sixteenth of the layer
below. A search compares the query with the whole top layer, which is small, and descends
from the best of it. On every layer it keeps a beam of the best vectors so far and
expands those whose neighbours it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS, SPREAD, TOP, STARTS = 16, 16, 512, 8


class SmallWorld:
    def __init__(self, vectors: np.ndarray, build_beam: int = 48, batch: int = 256):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        rank = np.random.default_rng(n).permutation(n)
        sizes = [n]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // SPREAD)
        #: Per layer, from the lowest: its members, and each vector's links (-1: none).
        self.members = [np.sort(rank[:size]) for size in sizes]
        self.links = [np.full((n, 2 * LINKS), -1, np.int32) for _ in sizes]
        self.top = rank[: sizes[-1]]
        at = 0
        while at < n:
            new = rank[at : at + min(batch, max(at, 16))]
            self._insert(new, at, build_beam)
            at += len(new)

    def _insert(self, new: np.ndarray, done: int, beam: int) -> None:
        """Link a batch to the nearest vectors of the graph so far and of the batch itself."""
        top = max(layer for layer, members in enumerate(self.members) if done < len(members))
        own = self.vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -2)
        start = self._descend(own, top, done) if done else None
        for layer in range(top, -1, -1):
            into = np.arange(len(new)) + done < len(self.members[layer])
            ids, near = np.broadcast_to(new, among.shape), among
            if done:
                start = np.where(start >= 0, start, start[:, :1])
                start, sims = self._beam(own, start, layer, beam)
                ids, near = np.hstack([ids, start]), np.hstack([near, sims])
            near = np.where(np.hstack([np.broadcast_to(into, among.shape), np.ones((len(new), near.shape[1] - len(new)), bool)]), near, -2)
            keep = min(beam, near.shape[1])
            order = np.argsort(-near, axis=1)[:, :keep]
            ids, near = np.take_along_axis(ids, order, 1)[into], np.take_along_axis(near, order, 1)[into]
            chosen = self._spread_out(ids, near)
            self.links[layer][new[into], :LINKS] = chosen
            self._link_back(layer, new[into], chosen)

    def _spread_out(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """``LINKS`` of the candidates, which come by similarity.

        First those that are nearer to the vector than to one another, which keeps
        ways out of a dense region; then the nearest of the others, which keeps the
        region itself connected.
        """
        seen = self.vectors[ids]
        between = np.matmul(seen, seen.transpose(0, 2, 1))
        taken = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            hidden = (taken[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
            taken[:, i] = ~hidden & (near[:, i] > -2) & (taken.sum(axis=1) < LINKS // 2)
        order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        out = np.full((len(ids), LINKS), -1, np.int32)
        chosen = np.where(np.take_along_axis(near, order, 1) > -2, np.take_along_axis(ids, order, 1), -1)
        out[:, : order.shape[1]] = chosen
        return out

    def _link_back(self, layer: int, new: np.ndarray, chosen: np.ndarray) -> None:
        """Link the chosen vectors to the new ones; who has too many keeps spread-out ones, then the nearest."""
        links = self.links[layer]
        sources, targets = np.repeat(new, LINKS), chosen.ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        targets, counts = np.unique(targets[order], return_counts=True)
        known = np.full((len(targets), 2 * LINKS + counts.max(initial=0)), -1, np.int64)
        known[:, : 2 * LINKS] = links[targets]
        column = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        known[np.repeat(np.arange(len(targets)), counts), 2 * LINKS + column] = sources[order]
        known = np.sort(known, axis=1)
        known[:, 1:][known[:, 1:] == known[:, :-1]] = -1
        near = np.where(known >= 0, np.einsum("td,tkd->tk", self.vectors[targets], self.vectors[known]), -2)
        order = np.argsort(-near, axis=1)[:, : 4 * LINKS]
        known, near = np.take_along_axis(known, order, 1), np.take_along_axis(near, order, 1)
        crowded = (known >= 0).sum(axis=1) > 2 * LINKS
        if crowded.any():
            spread = self._spread_out(known[crowded], near[crowded])
            first = (known[crowded][:, :, None] == spread[:, None, :]).any(axis=2)
            order = np.argsort(~first, axis=1, kind="stable")
            known[crowded] = np.take_along_axis(known[crowded], order, 1)
        links[targets] = known[:, : 2 * LINKS]

    def _descend(self, queries: np.ndarray, layer: int, done: int | None = None) -> np.ndarray:
        """The best vectors to start from on a layer; ``done``: how many are in the graph so far."""
        top = self.top[:done]
        near = queries @ self.vectors[top].T
        start = top[np.argsort(-near, axis=1)[:, :STARTS]]
        for at in range(len(self.links) - 1, layer, -1):
            start = self._beam(queries, start, at, STARTS)[0]
            start = np.where(start >= 0, start, start[:, :1])
        return start

    def _beam(self, queries: np.ndarray, start: np.ndarray, layer: int, beam: int, step: int = 4):
        """The best ``beam`` vectors found per query, with their similarities."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[rows, start] = True
        ids = np.hstack([start, np.full((len(queries), max(beam - start.shape[1], 0)), -1)])
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("bd,bkd->bk", queries, self.vectors[ids]), -2)
        done = ids < 0
        while not done.all():
            best = np.argsort(np.where(done, 3, -near), axis=1)[:, :step]
            open_ = ~np.take_along_axis(done, best, 1)
            np.put_along_axis(done, best, True, 1)
            found = np.where(open_[:, :, None], self.links[layer][np.take_along_axis(ids, best, 1)], -1)
            found = np.sort(found.reshape(len(queries), -1), axis=1)
            fresh = (found >= 0) & ~seen[rows, found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            at, column = np.nonzero(fresh)
            seen[at, found[at, column]] = True
            sims = np.full(found.shape, -2, np.float32)
            sims[at, column] = np.einsum("nd,nd->n", queries[at], self.vectors[found[at, column]])
            ids, near = np.hstack([ids, found]), np.hstack([near, sims])
            done = np.hstack([done, ~fresh])
            order = np.argsort(-near, axis=1, kind="stable")[:, : max(beam, start.shape[1])]
            ids, near, done = (np.take_along_axis(x, order, 1) for x in (ids, near, done))
        return ids, near

    def within(
        self, queries: np.ndarray, least: float, beam: int = 32, batch: int = 256
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (query, vector) found with a similarity of ``least`` or more, a bounded part at a time.

        The beam finds the region. From every vector in it that is near enough the
        search goes on, so a query can have any number of partners. A pair comes once.
        """
        part = 1 + 2_000_000 // self.vectors.shape[1]
        for at in range(0, len(queries), batch):
            own = queries[at : at + batch].astype(np.float32)
            ids, near = self._beam(own, self._descend(own, 0), 0, beam)
            row, column = np.nonzero(near >= least - 1e-4)
            seen = np.zeros((len(own), len(self.vectors)), bool)
            seen[row, ids[row, column]] = True
            waiting = [(row, ids[row, column])]
            while waiting:
                row, vector = waiting.pop()
                if len(row) > part:
                    waiting.append((row[part:], vector[part:]))
                    row, vector = row[:part], vector[:part]
                if not len(row):
                    continue
                yield row + at, vector
                more = self.links[0][vector]
                row, vector = np.repeat(row, more.shape[1])[more.ravel() >= 0], more[more >= 0]
                key = np.unique((row * len(self.vectors) + vector)[~seen[row, vector]])
                row, vector = np.divmod(key, len(self.vectors))
                seen[row, vector] = True
                close = np.zeros(len(row), bool)
                for i in range(0, len(row), part):
                    some = slice(i, i + part)
                    sims = np.einsum("nd,nd->n", own[row[some]], self.vectors[vector[some]])
                    close[some] = sims >= least - 1e-4
                waiting.append((row[close], vector[close]))
