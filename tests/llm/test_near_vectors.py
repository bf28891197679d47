"""Links and groups of vectors, compared with all pairs of small made-up tables."""

import numpy as np
import pytest

from barflow.llm.near_vectors import group_near_vectors
from barflow.llm.vector_graph import build, linked

SCHEMA = "vec_id long, embedding array<float>, label int, component_id int, row string"


def _noisy(rng, centre, n, noise):
    return centre + rng.normal(size=(n, len(centre))) * noise / np.sqrt(len(centre))


def _expected(rows, least):
    usable = {k: np.array(v, dtype=np.float32).astype(float) for k, (_, v, label, *_) in enumerate(rows)
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links, group = [0] * len(rows), list(range(len(rows)))
    for a, x in usable.items():
        for b, y in usable.items():
            if a < b and rows[a][2] == rows[b][2] and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[a] += 1
                links[b] += 1
                old, new = group[b], group[a]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    return [(r[0], links[k], smallest[group[k]]) for k, r in enumerate(rows)]


@pytest.mark.parametrize("limit", [2048, 64])
def test_links_and_groups_match_all_pairs(spark, limit):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    parts = [_noisy(rng, c, rng.integers(1, 9), 0.4) for c in centres]
    parts += [_noisy(rng, centres[0], 150, 0.05), _noisy(rng, centres[1], 40, 1.2)]  # a crowd and a loose cloud
    vectors = np.concatenate(parts)
    rows = [(int(k), v.tolist(), int(label), 1, "clash") for k, v, label in
            zip(rng.permutation(len(vectors)) - 5, vectors, rng.choice([1, 1, 1, 2], len(vectors)))]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, [], 1),
             (1005, rows[0][1], None), (1006, [1.0, 2.0], 1), (1007, [2.0, 4.0], 1), (None, rows[3][1], rows[3][2]), rows[4][:3], rows[4][:3]]
    rows = [(*r, 1, "clash")[:5] for r in rows]
    found = group_near_vectors(spark.createDataFrame(rows, SCHEMA), least=0.93, limit=limit, min_recall=1.0).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    order = lambda rows: sorted(rows, key=str)
    expected = _expected(rows, 0.93)
    if limit > len(rows):
        assert order(tuple(r)[:3] for r in found) == order(expected)
    else:  # clusters may part a few of the looser links, and never add one
        true = {k: n for k, n, _ in expected}
        assert len(found) == len(rows) and all(r["n_links"] <= true[r["vec_id"]] for r in found)
        assert sum(r["n_links"] for r in found) >= 0.95 * sum(n for _, n, _ in expected)


def test_graph_search_reaches_large_groups():
    rng = np.random.default_rng(8)
    x = np.concatenate([_noisy(rng, c, n, 0.2) for c, n in zip(rng.normal(size=(300, 32)), [600] + [2] * 299)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    count, group = linked(x, build(x), 0.93, np.full((len(x), 1), -1))
    true = (x @ x.T >= 0.93).sum(axis=1) - 1
    assert (count <= true).all() and count.sum() >= 0.99 * true.sum() and (group[:600] == 0).mean() > 0.99


def test_empty_table_has_no_groups(spark):
    assert group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
