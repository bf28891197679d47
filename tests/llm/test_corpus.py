"""Operators over whole corpora: groups, shards, sequences, token files and archives."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barflow.llm.components import connected_components
from barflow.llm.near_duplicates import drop_near_duplicates, fingerprint_links, group_near_duplicates
from barflow.llm.packing import pack_documents, plan_sequences
from barflow.llm.sharding import assign_shards, propagate_labels
from barflow.llm.token_files import SequenceFile, read_token_files, write_token_files
from barflow.llm.tokens import Encoder
from barflow.llm.warc import read_warc, write_warc
from barflow.session import new_work_dir

SCHEMA = "doc_id long, text string"
FRAGMENTS = ["a", "b", "é", "É", "'", "'s", "'ll", " ", "  ", "\n", "\t", ",", ".", "12", "–", "\xa0", "́", "×", "日本", "ß",
             "\r\n", "|", "<|endoftext|>", "<|startoftext|>", "<|endof", "foo", "İ", "Σ", "\x1c", "🙂"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    rng = random.Random(2)
    texts = ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 40))) for _ in range(5000)] + [None, ""]
    own, tokenizer = Encoder(_file(name), max_known=1000), Tokenizer.from_file(_file(name))
    for part in (texts[:2500], texts[2500:]):
        ids, bounds = own.encode(pa.array(part))
        expected = tokenizer.encode_batch([t or "" for t in part], add_special_tokens=False)
        assert all(ids[a:b].tolist() == e.ids for a, b, e in zip(bounds[:-1], bounds[1:], expected))


@pytest.mark.parametrize("bucket_limit", [1024, 3])
def test_fingerprint_links_join_what_is_near(spark, bucket_limit):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(4)]
    points = sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(40)})
    group = {p: {p} for p in points}
    for i, a in enumerate(points):
        for b in points[:i]:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in points], "fingerprint long")
    found = {}
    for r in connected_components(fingerprint_links(table, 4, bucket_limit)).collect():
        found.setdefault(r["component"], set()).add(int(np.int64(r["node"]).view(np.uint64)))
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in {id(g): g for g in group.values()}.values() if len(g) > 1)


def test_one_near_duplicate_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame(
        [(5, text, 1), (3, text + " more", 2), (3, text + " more", 2), (9, None, 3), (8, "", 4), (7, "other words here", 5), (None, text, 6)],
        "doc_id long, text string, component_id int")
    groups = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(docs.select("doc_id", "text")).collect()}
    assert groups == {5: 3, 3: 3, 9: 8, 8: 8, 7: 7, None: 3}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["component_id"] for r in kept.collect()) == [2, 4, 5, 6]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(3)
    for size in (8, 64, 512):
        lengths = [min(size, max(1, int(rng.lognormvariate(np.log(size / 4), 1)))) for _ in range(3000)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        filled, placed = {}, dict.fromkeys(counts, 0)
        for length, low, high, per, first, at in plan_sequences(counts, size):
            for k in range(high - low):
                filled.setdefault(first + k // per, []).append((at + k % per * length, length))
                placed[length] += 1
        for pieces in filled.values():
            ends = 0
            for at, length in sorted(pieces):
                assert at == ends
                ends += length
            assert ends <= size
        assert placed == counts and len(filled) <= 1.01 * sum(lengths) / size + 1


def test_packed_documents_keep_their_ids(spark):
    docs = [(1, "some words " * 30), (2, None), (2, None), (3, ""), (4, "a few words"), (None, "no id")]
    rows = pack_documents(spark.createDataFrame(docs, SCHEMA), _file("word_bpe_49k.json"), max_tokens=16, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    whole = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in docs)
    texts, places = {}, set()
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
        if r["doc_id"] != 2:
            texts.setdefault(r["doc_id"], []).extend(r["ids"])
        cells = {(r["sequence_id"], r["offset"] + k) for k in range(r["length"])}
        assert not cells & places and max(c[1] for c in cells) < 16
        places |= cells
    assert sorted([*texts.values(), [0], [0]]) == whole
    assert pack_documents(spark.createDataFrame([], SCHEMA), _file("word_bpe_49k.json")).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    docs = [(i, f"text {i}") for i in range(150)] + [(i, "copy") for i in range(150, 153)] + [(i, "hot") for i in range(200, 260)]
    rows = assign_shards(spark.createDataFrame([*docs, (300, None), (300, None)], SCHEMA), shards=8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == 215 and len(slots) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in rows if 150 <= r["doc_id"] < 153}) == 1
    assert len({r["shard"] for r in rows if 200 <= r["doc_id"] < 260}) <= 4
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_find_room_in_any_shard(spark):
    # Every text twice but a few, and one that fills a third of all places.
    docs = [f"pair {i // 2}" for i in range(600)] + ["hot"] * 320 + [f"text {i}" for i in range(40)]
    rows = assign_shards(spark.createDataFrame(list(enumerate(docs)), SCHEMA), shards=12).collect()
    homes = {}
    for r in rows:
        homes.setdefault(docs[r["doc_id"]], set()).add(r["shard"])
    assert [text for text, found in homes.items() if len(found) > 1] == ["hot"] and len(homes["hot"]) == 4
    assert {sum(r["shard"] == k for r in rows) for k in range(12)} == {80}


def test_token_files_round_trip(spark):
    docs = [(i, f"text number {i} " * (i % 7)) for i in range(60, 0, -1)] + [(100, None), (101, "x" * 3000)]
    files = write_token_files(spark.createDataFrame(docs, SCHEMA), new_work_dir(spark, "test"), _file("byte_bpe_50k.json"), length=32)
    tokenizer, start = Tokenizer.from_file(_file("byte_bpe_50k.json")), 0
    found = {r["doc_id"]: r for r in read_token_files(spark, files).collect()}
    for i, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    last = files.orderBy("part").collect()[-1]
    ids, mask = SequenceFile(last["tokens"]).sequence((last["n_tokens"] - 1) // 32)
    assert len(ids) == 32 and mask.sum() == (last["n_tokens"] - 1) % 32 + 1


def test_archives_round_trip_and_push_filters(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a", long), (7, "http://b\r\nX: y", long), (3, None, long), (4, "http://c", None), (5, "http://d", "WARC/1.1\r\n\r\n")]
    path = new_work_dir(spark, "test")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {int(r["record_id"][10:-1]): r for r in read_warc(spark, path).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {1: "revisit", 3: "revisit", 7: "response", 4: "response", 5: "response"}
    assert rows[1]["refers_to"] == "<urn:page:7>" and rows[1]["payload"] is None and rows[1]["payload_bytes"] == len(long.encode())
    assert rows[7]["payload"].decode() == long and rows[4]["payload"] == b"" and rows[5]["payload"] == b"WARC/1.1\r\n\r\n"
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert "Filter" not in revisits._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")


def test_labels_move_copies_together_under_quotas(spark):
    # Groups of 2 to 9 members, spread over 6 shards; the two halves of one group stand in shards 1 and 4.
    rng = random.Random(4)
    groups = [(0, 4, {1: 2, 4: 2})] + [(g, n, {k: 1 for k in rng.sample(range(6), min(n, 6))} | {0: max(1, n - 5)})
                                        for g, n in enumerate([2, 3, 5, 9] * 12, 1)]
    groups = [(g, sum(votes.values()), votes) for g, _, votes in groups]
    total = sum(n for _, n, _ in groups)
    quotas = [total // 6 + (k < total % 6) for k in range(6)]
    table = spark.createDataFrame(groups, "group long, n long, votes map<int,long>")
    labels = propagate_labels(table, quotas)
    homes = {r["group"]: r["shard"] for r in labels.homes.collect()}
    assert labels.rounds >= 1 and len(homes) == len(groups) and labels.room == [0] * 6
    assert len({g for g, *_ in labels.parted}) < 6
    used = [sum(n for g, n, _ in groups if homes[g] == k) + sum(b - a + 1 for _, a, b, s in labels.parted if s == k)
            for k in range(6)]
    assert used == quotas
    roomy = propagate_labels(table.where("group = 0"), [50] * 6)
    assert roomy.homes.first()["shard"] in (1, 4) and roomy.rounds == 1


def test_shards_match_their_definition(spark):
    rng = random.Random(12)
    texts = [rng.choice(["é", "same text", "", None, f"own {i}", f"own {i}"]) for i in range(90)]
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), SCHEMA), shards=7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(90))
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    for k in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots))) and len(slots) in (90 // 7, 90 // 7 + 1)
