"""Suffix arrays over word sequences, built by prefix doubling with numpy."""

from __future__ import annotations

import numpy as np

from barflow.llm.words import Words, covered, window_hashes


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes of ``symbols`` and each one's common prefix with the next in that order.

    Prefix doubling ranks the suffixes by 1, 2, 4, ... symbols until all differ.
    The ranks of every round are kept, so that common prefixes follow by adding
    up the longest rounds on which two suffixes agree.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    rounds, width = [rank], 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)]) if n else 0
        if not n or rank[order[-1]] == n - 1:
            break
        rounds.append(rank)
        width *= 2
    shared = np.zeros(max(n - 1, 0), dtype=np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        left, right = order[:-1] + shared, order[1:] + shared
        inside = np.flatnonzero(np.maximum(left, right) + (1 << k) <= n)
        same = inside[rounds[k][left[inside]] == rounds[k][right[inside]]]
        shared[same] += 1 << k
    return order, shared


def longest_repeats(words: Words, least: int) -> np.ndarray:
    """For each word, the length of the longest run starting there that its document holds twice or more.

    Runs under ``least`` words count as 0.  Only words inside a repeated window of
    ``least`` words go into the suffix array; each stretch of them ends in a
    symbol of its own, so no common prefix crosses it.
    """
    n = len(words.value)
    out = np.zeros(n, dtype=np.int64)
    doc = words.doc
    value = words.value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = window_hashes(value, least)
    at = np.flatnonzero(doc[:len(hashes)] == doc[least - 1:]) if len(hashes) else np.zeros(0, dtype=np.int64)
    order = np.argsort(hashes[at], kind="stable")
    equal = np.diff(hashes[at][order]) == 0
    twice = np.concatenate([equal, [False]]) | np.concatenate([[False], equal]) if len(at) else np.zeros(0, dtype=bool)
    if not twice.any():
        return out
    inside = covered(at[order[twice]], least, n)
    places = np.flatnonzero(inside)
    ends = np.flatnonzero(np.append(np.diff(places) > 1, True) | np.append(np.diff(doc[places]) != 0, True))
    symbols = np.unique(value[places], return_inverse=True)[1].astype(np.int64)
    own = len(places) + np.arange(len(ends))
    order, shared = suffix_array(np.insert(symbols, ends + 1, own))
    best = np.zeros(len(order), dtype=np.int64)
    best[order[:-1]] = shared
    best[order[1:]] = np.maximum(best[order[1:]], shared)
    best = np.delete(best, ends + 1 + np.arange(len(ends)))
    out[places] = np.where(best >= least, best, 0)
    return out
