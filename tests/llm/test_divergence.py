"""The source audit, compared with plain Python integers over small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from barflow.llm.divergence import audit_sources, joint_values

SCHEMA = "lang string, source string, text string, term string"


def _expected(docs, top):
    counts, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    rows = set()
    for lang, names in sources.items():
        terms = [t for t, n in seen[lang].items() if n >= 3]

        def prices(names):
            own = [sum(counts[lang, s][t] for s in names) for t in terms]
            return [1 + 10**9 * (n + 1) // (sum(own) + len(terms)) for n in own], own

        price = {s: prices([s]) for s in names}
        whole, _ = prices(names)
        for s in names:
            p, own = price[s]
            pairs = [(h, sum((a - b) ** 2 // b for a, b in zip(p, price[h][0]))) for h in names if h != s]
            apart = [(t, (a - b) ** 2 // b) for t, n, a, b in zip(terms, own, p, whole) if n and a > b]
            for part, found, most in (("pair", pairs, None), ("term", apart, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(found[:most], 1)}
    return rows


def test_values_and_ranks_match_plain_python(spark):
    rng = random.Random(5)
    words = [*"abcdefghijklmnop", "É", "é", "Zoë", "x-y", "日本", "don't", "A1b", "_", "42"]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]),
             " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 40)))) for _ in range(200)]
    docs += [("en", "s4", "Long text " * 60_000), ("en", "s5", None), ("fr", "s1", "only one source"), ("xx", "s1", "1 2"),
             ("xx", "s2", ""), ("en:s", "1", "a"), ("en", "s:1", "a")] + [("en", "s1", "one copied line of text")] * 30
    rng.shuffle(docs)
    rows = audit_sources(spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA), top_terms=7).collect()
    assert len(rows) == len({tuple(r) for r in rows}) and {tuple(r) for r in rows} == _expected(docs, 7)


def test_joint_tables_are_exact_over_many_tiles():
    rng = np.random.default_rng(6)
    levels = 1 + (10**9 / rng.zipf(1.3, size=(5000, 7)).clip(1, 10**9)).astype(np.int64)
    expected = [[int(((p - q) ** 2 // q).sum()) for q in levels.T] for p in levels.T]
    assert joint_values(levels).tolist() == expected


def test_empty_table_has_no_sources(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
