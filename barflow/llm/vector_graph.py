"""A flat proximity graph over a few thousand vectors, built and searched with numpy in one task."""

from __future__ import annotations

import numpy as np

UNSEEN = np.float32(-2)  # below any cosine
NEAR = 24  # neighbours kept after pruning; as many again point back
FAR = 4  # links to arbitrary vectors, so that distant regions stay in reach
BATCH = 256
WIDTH = 8  # rows that a walk goes on from at a time


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors as double-precision rows of length one."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def build(x: np.ndarray, pool: int = 64, slack: float = 1.2) -> np.ndarray:
    """Neighbour numbers of every row of ``x`` (unit vectors), padded with -1.

    Of the ``pool`` nearest vectors, those are kept that no nearer kept one stands
    ``slack`` times closer to, which leaves links in all directions.
    """
    n, x = len(x), x.astype(np.float32)
    pool = min(pool, n - 1)
    near = np.full((n, 2 * NEAR + FAR), -1, dtype=np.int64)
    if pool <= 0:
        return near
    far = np.random.default_rng(n).integers(0, n, size=(n, FAR))
    for low in range(0, n, BATCH):
        own = np.arange(low, min(n, low + BATCH))
        sim = x[own] @ x.T
        sim[own - low, own] = UNSEEN
        found = np.argpartition(-sim, pool - 1, axis=1)[:, :pool]
        order = np.argsort(-np.take_along_axis(sim, found, 1), axis=1)
        found = np.take_along_axis(found, order, 1)
        gap = 1 - np.take_along_axis(sim, found, 1)
        between = 1 - np.einsum("bid,bjd->bij", x[found], x[found], optimize=True)
        left = np.ones(found.shape, dtype=bool)
        rows = np.arange(len(own))
        for slot in range(NEAR):
            pick = left.argmax(axis=1)
            some = left[rows, pick]
            near[own[some], slot] = found[rows, pick][some]
            left &= slack * slack * between[rows, pick] > gap
            left[rows, pick] = False
    source, slot = np.nonzero(near >= 0)
    target = near[source, slot]
    order = np.lexsort((slot, target))  # the closest links back come first
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = place < NEAR
    near[target[back], NEAR + place[back]] = source[back]
    near[:, 2 * NEAR:] = far
    return near


def search(x: np.ndarray, near: np.ndarray, queries: np.ndarray, starts: np.ndarray, reach: float, beam: int = 16) -> np.ndarray:
    """Cosines of the rows ``queries`` with all rows that a walk along ``near`` meets, else :data:`UNSEEN`.

    A walk begins at ``starts`` and at the query's own place.  It goes on from the closest
    ``beam`` rows met, and from every row within ``reach`` however many there are.
    """
    own = x[queries]
    met = np.full((len(queries), len(x)), UNSEEN)
    ahead = met.copy()

    def meet(query, row):
        met[query, row] = ahead[query, row] = np.einsum("pd,pd->p", own[query], x[row])

    for row in starts:
        meet(np.arange(len(queries)), np.full(len(queries), row))
    meet(np.arange(len(queries)), queries)
    active, width, beam = np.arange(len(queries)), min(WIDTH, len(x)), min(beam, len(x))
    while len(active):
        open_ = ahead[active]
        pick = np.argpartition(-open_, width - 1, axis=1)[:, :width]
        cosine = np.take_along_axis(open_, pick, 1)
        least = np.minimum(-np.partition(-met[active], beam - 1, axis=1)[:, beam - 1], reach)
        going = (cosine > UNSEEN) & (cosine >= least[:, None])
        query, row = np.repeat(active, going.sum(axis=1)), pick[going]
        active = active[going.any(axis=1)]
        ahead[query, row] = UNSEEN
        query, row = np.repeat(query, near.shape[1]), near[row].ravel()
        new = row >= 0
        new[new] = met[query[new], row[new]] == UNSEEN
        meet(query[new], row[new])
    return met


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the smallest member known for each row) after the links ``a[i]`` - ``b[i]``."""
    while True:
        one, other = group[a], group[b]
        apart = one != other
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (group[group] != group).any():
            group = group[group]


def linked(x: np.ndarray, near: np.ndarray, least: float, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of links (cosine of ``least`` or more) and the smallest row of its group.

    ``elsewhere`` has numbers of other places that a row stands in, padded with -1; a
    link of rows that share one is not counted here, only followed.
    """
    small, count, group = x.astype(np.float32), np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    medoid = np.array([np.argmax(x @ x.sum(axis=0))])
    for low in range(0, len(x), BATCH):
        queries = np.arange(low, min(len(x), low + BATCH))
        query, row = np.nonzero(search(small, near, queries, medoid, least - 1e-4) >= least - 1e-4)
        query += low
        # Walks compare in single precision; links are settled in double precision.
        sure = (np.einsum("pd,pd->p", x[query], x[row]) >= least) & (query != row)
        query, row = query[sure], row[sure]
        group = join_groups(group, query, row)
        shared = np.zeros(len(query), dtype=bool)
        for i in elsewhere.T:
            for j in elsewhere.T:
                shared |= (i[query] == j[row]) & (i[query] >= 0)
        count += np.bincount(query[~shared], minlength=len(x))
    return count, group
