"""The filter audit, compared with filters applied one after another to small made-up rows."""

import random
import re
from itertools import permutations

from barflow.llm.filter_audit import audit_filters, text_failures

SCHEMA = "doc_id long, text string, lang string, A string, __text int"


def _failed(doc, docs):
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, fails in {
        "A": len(words) < 6, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc[0] is not None and any(d[0] is not None and d[0] < doc[0] and (d[1] or "") == text for d in docs),
    }.items() if fails}


def test_every_order_matches_filters_applied_in_turn(spark):
    rng = random.Random(4)
    words = ["a", "b", "c", "é", "dd", "A", "x#", "|", "long", "words", "of", "text", "　"]
    docs = [(i, rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(0, 14))), rng.choice(["en", "de", None]))
            for i in range(150)]
    docs += [(i, "one and the same long text", "en") for i in range(200, 230)]
    docs += [(5, "one and the same long text", "fr"), (5, "one and the same long text", "fr"), (None, None, ""),
             (None, "one and the same long text", "fr"), (300, "word " * 100_000, "fr")]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA)
    good = {d[0] for d in docs if d[0] is not None and d[0] % 3 == 0}
    failures = text_failures(table, ["lang"], min_words=6).selectExpr("*", "doc_id % 3 = 0 AS good")
    rows = {(r["part"], r["filter_order"], r["step"]): r for r in audit_filters(failures, "ABCDE", "lang", ["good"]).collect()}
    failed = [(_failed(d, docs), d[2] or "", d[0] in good) for d in docs]
    assert len(rows) == len({p for _, p, _ in failed}) * 120 * 5
    shares = {}
    for part in {p for _, p, _ in failed}:
        own = [(f, g) for f, p, g in failed if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                r = rows[part, "".join(order), step]
                assert (r["kept"], r["removed"], r["good_lost"]) == (len(left), len(out), sum(g for _, g in out))
                assert r["redundant"] == sum(name in f for f, _ in own) - len(out)
                assert r["unique_fails"] == sum(f == {name} for f, _ in own)
                shares[part, name] = shares.get((part, name), 0) + len(out)
    assert all(r["shapley"] == shares[k[0], k[1][k[2] - 1]] for k, r in rows.items())


def test_empty_table_has_no_steps(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(text_failures(empty, ["lang"]), "ABCDE", "lang").count() == 0
