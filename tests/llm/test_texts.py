"""Operators over texts, each against a plain version on small made-up documents."""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.cotraining import classify_quality
from starloom.llm.licences import NOTICES, find_licences
from starloom.llm.mixing import mix_sources
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm import packing
from starloom.llm.packing import Index, Terms, pack_documents
from starloom.llm.repeats import _cut, remove_repeats
from starloom.llm.rules import STATISTICS, deal_over_trees, judge_documents, value_at
from starloom.llm.token_files import KeyIndex, Shard, read_token_files, write_token_files
from starloom.llm.tokens import TextEncoder, default_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, n_words int"


def _documents():
    """Made-up texts: copies, edits, shared passages, odd spaces, runs, nulls, one very long one, a hot source."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "no break", "a,b", "!!"]

    def prose(n):
        return [chance.choice(words) for _ in range(n)]

    passage, texts = prose(40), []
    for i in range(40):
        texts.append(" ".join(prose(chance.randrange(1, 120)) + (passage if i % 3 == 0 else [])))
    first = prose(100)
    for i in range(12):  # a chain of edits, each near the one before
        texts.append(" ".join(first[:i * 4] + ["new"] * (i > 0) + first[i * 4 + 1:]))
    texts += [texts[0]] * 3 + [None, "", " \t\n", "one", "ONE", "x " * 60, "  two\n\nlines \x0b here\r\n", "<|endoftext|> 'tis we'll", " ".join(prose(30_000))]
    chance.shuffle(texts)
    return [(i, t, "en", "big" if i % 3 else None, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for key, text, *_ in rows:
        words = [x.lower() for x in _words(text)]
        sets[key] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.key: (r.n_shingles, r.component, r.kept) for r in near_duplicates(docs, "doc_id", "text").collect()}
    assert found == {k: (len(sets[k]), component[k], component[k] == k) for k in sets}
    assert near_duplicates(nothing, "doc_id", "text").count() == 0


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_remove_repeats(spark, docs, rows, nothing, partitions):
    lowest, expected = {}, {}
    for key, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 12):
            lowest.setdefault(tuple(words[i:i + 13]), key)
    for key, text, *_ in rows:
        words = _words(text)
        gone = set()
        for i in range(len(words) - 12):
            if lowest[tuple(words[i:i + 13])] < key:
                gone.update(range(i, i + 13))
        left = [x for i, x in enumerate(words) if i not in gone]
        expected[key] = (len(words), len(gone), hashlib.sha256(b" ".join(left)).hexdigest(), left)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = remove_repeats(docs, "doc_id", "text", output="sha256").collect()
        texts = remove_repeats(docs, "doc_id", "text", carry=("lang", "kept")).collect()
        assert remove_repeats(nothing, "doc_id", "text").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert {r.key: (r.n_words, r.n_removed, r.sha256) for r in found} == {k: x[:3] for k, x in expected.items()}
    assert {r.key: _words(r.text) for r in texts} == {k: x[3] for k, x in expected.items()}
    assert {(r.carried.lang, r.carried.kept) for r in texts} == {("en", "x")}


def test_remove_repeats_holds_little_beside_a_chunk():
    chance = np.random.default_rng(5)
    texts = [" ".join(map(str, chance.integers(0, 100_000, 2_000))) for _ in range(1_500)]  # made-up words
    chunk = pa.table({"key": pa.array(range(1_500), pa.int64()), "text": texts, "chunk": pa.array([0] * 1_500, pa.int32())})
    answers = pa.table({"chunk": pa.array([], pa.int32()), "hashes": pa.array([], pa.binary())})
    tracemalloc.start()
    try:
        found = _cut(chunk, answers, 13, "text")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["text"].to_pylist() == texts
    assert peak < 8 * sum(map(len, texts))


def _ids(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for k, t, *_ in rows}


def test_encoder_equals_the_library():
    texts = ["a  b", "x \n y", "a\tb\t\nc", " a ", "a\x1cb c", "12,3. 4.", "a\n b", "é é, ñ.", "foo.\nbar,", "don't", "a\0b", ". , a.", "", None]
    # Made-up strings of white space, letters, digits, marks and special tokens in any order.
    parts = [*"  \n\t\r\x0b\x0c\x1d\x85\xa0\u1680\u2009\u2028\u3000", *"abcAB,.'!7é漢", "e\u0301", "\u201c", "'s", "<|endoftext|>", "word", " the", "\n\n"]
    chance = random.Random(4)
    texts += ["".join(chance.choices(parts[:4] + parts[14:] if i % 3 else parts, k=chance.randrange(30))) for i in range(4000)]
    encoder, tokenizer = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    column, found = pa.array([None, *texts])[1:], []
    for _ in range(2):  # the second time all pieces are known
        for ids, sizes in encoder.encode(column):
            found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == 2 * [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_token_files_round_trip(docs, rows, nothing):
    manifest = write_token_files(docs, "doc_id", "text", default_tokenizer())
    expected, start = _ids(rows), 0
    found = {r.key: (r.start, bytes(r.ids)) for r in read_token_files(manifest).collect()}
    assert len(found) == len(rows)
    for key in sorted(expected):
        assert found[key] == (start, expected[key])
        start += len(expected[key]) // 4
    one = manifest.where("start = 0").first()
    shard = Shard(one.folder, one.name)
    assert shard.ids(0).astype("<u4").tobytes() == expected[0] and shard.ids(10**9) is None
    assert read_token_files(write_token_files(nothing, "doc_id", "text", default_tokenizer())).count() == 0


def test_token_files_keep_repeated_and_null_keys(spark):
    rows = [(7, "a b"), (7, "c"), (None, "d"), (None, None), (-3, "e")]
    found = read_token_files(write_token_files(spark.createDataFrame(rows, "k bigint, t string"), "k", "t", default_tokenizer())).collect()
    assert Counter(r.key for r in found) == {7: 2, None: 2, -3: 1}
    assert sorted(len(r.ids) // 4 for r in found) == [1, 2, 2, 2, 3]


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    index = KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(5000))
    assert (index.find(keys[:1000] + 1) == -1).all()


def test_packing_covers_every_id_once(docs, rows, nothing):
    ids, pieces, sequences = _ids(rows), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, "doc_id", "text", default_tokenizer(), 256).collect():
        pieces[r.key].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    assert {k: b"".join(x for _, x in sorted(v)) for k, v in pieces.items()} == ids
    full = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
        full += end == 256
    assert full >= len(sequences) - 8  # one a shard may be short
    assert pack_documents(nothing, "doc_id", "text", default_tokenizer()).count() == 0


def test_packing_ranks_by_all_terms():
    chance = np.random.default_rng(4)
    docs = [np.append(chance.integers(1, 300, chance.integers(5, 200)), 0) for _ in range(200)] + [np.array([0]), np.array([999, 0])]
    n, mean = len(docs), np.mean([len(x) for x in docs])
    counts = [Counter(x[:-1].tolist()) for x in docs]
    found = Counter(t for x in counts for t in x)
    unused = np.arange(n) % 3 > 0
    weights = Terms(np.array([found[t] for t in range(1000)]), n, sum(map(len, docs)))
    for seed in (0, 5, 200, 201):
        expected = {}
        for i, own in enumerate(counts):
            damped = 1.2 * (0.25 + 0.75 * len(docs[i]) / mean)
            score = sum(np.log1p((n - found[t] + 0.5) / (found[t] + 0.5)) * own[t] * 2.2 / (own[t] + damped) for t in counts[seed] if t in own)
            if unused[i] and score:
                expected[i] = score
        near = list(Index(np.concatenate(docs).astype(np.uint16), np.array([len(x) for x in docs]), weights).nearest(seed, unused))
        assert sorted(near) == sorted(expected)
        assert [expected[x] for x in near] == pytest.approx(sorted(expected.values(), reverse=True), rel=1e-4)


def test_packing_deals_like_documents_into_one_shard(spark, monkeypatch):
    chance = random.Random(6)
    topics = [[f"{x}{i}" for i in range(60)] for x in ("tree", "stone", "river", "cloud")]
    rows = [(i, " ".join(chance.choices(topics[i % 4], k=40))) for i in range(1200)]
    monkeypatch.setattr(packing, "_SHARD_TOKENS", 10_000)
    shards = defaultdict(Counter)
    for r in pack_documents(spark.createDataFrame(rows, "k bigint, t string"), "k", "t", default_tokenizer(), 512).collect():
        shards[r.sequence_id >> 32][r.key % 4] += 1
    assert len(shards) >= 8
    assert sum(max(x.values()) for x in shards.values()) >= 0.8 * sum(sum(x.values()) for x in shards.values())


def test_copies_of_a_document_are_packed_apart(spark):
    chance = random.Random(8)
    rows = [(i, " ".join(chance.choices(["oak", "elm", "ash", f"n{i}"], k=30))) for i in range(120)]
    rows = 2 * rows + [(None, "no key")] * 5
    found = pack_documents(spark.createDataFrame(rows, "k bigint, t string"), "k", "t", default_tokenizer(), 256).collect()
    assert sum(len(r.ids) // 4 for r in found) == sum(r.doc_tokens for r in found if r.start == 0)
    assert sum(r.start == 0 for r in found) == 245
    assert set(Counter((r.sequence_id, r.key) for r in found if r.key is not None).values()) == {1}
    sizes = Counter()
    for r in found:
        sizes[r.sequence_id] += len(r.ids) // 4
    assert sum(x < 256 for x in sizes.values()) <= 3


def test_mix_meets_targets(docs, rows, nothing):
    found = mix_sources(docs, "doc_id", "source", "text", block_words=64).collect()
    again = mix_sources(docs.repartition(2), "doc_id", "source", "text", block_words=64).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, again), key=repr)
    sizes, taken, target, blocks = Counter(), Counter(), {}, defaultdict(Counter)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        own = sum(p.n_words for p in r.pieces)
        assert r.size == len(_words(texts[r.key])) and own <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += own
        target[r.source] = r.target
        for p in r.pieces:
            blocks[p.shard][r.source] += p.n_words
    total = sum(sizes.values())
    wanted = {"big": 1.5 * total * 3 / 4, None: 1.5 * total / 4}
    for a, b in (("big", None), (None, "big")):
        if wanted[a] > 2 * sizes[a]:
            wanted = {a: 2 * sizes[a], b: 1.5 * total - 2 * sizes[a]}
    assert target == pytest.approx(wanted)
    assert all(abs(taken[x] - target[x]) < 1 for x in target)
    shares = [sum(x.values()) for x in blocks.values()]
    assert len(shares) == 16 and max(shares) - min(shares) <= 64 * 6
    assert mix_sources(nothing, "doc_id", "source", "text").count() == 0


def _labelled(spark):
    """Made-up prose, good and junk, with labels for two thirds of it."""
    chance = random.Random(5)
    rows = []
    for i in range(600):
        words = [chance.choice(["tree", "river", "stone", "walks", "slowly", "under", "bright", "old"]) + chance.choice(["", "s", "y"]) for _ in range(80)]
        text = " ".join(words) + "." if i % 23 else " ".join(x + "#" * chance.randrange(i % 5 + 2) for x in words)
        rows.append((i, text, "en", f"s{i % 5}"))
    rows += [(600, None, None, None), (601, "", "en", "s1"), (602, "short", "en", "s1"), (603, "a b c " * 50, "en", "s1")]
    labels = [(i, int(i % 23 > 0)) for i in range(600) if i % 3]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_rules_and_classifier_on_documents_without_labels(spark, nothing):
    docs, labels = _labelled(spark)
    rules = {r.key: r for r in judge_documents(docs, "doc_id", "text", labels).collect()}
    assert len(rules) == 604 and all(rules[i].base_failed and not rules[i].kept for i in range(600, 604))
    assert (rules[603].n_words, rules[603].n_repeat_words, rules[602].word_chars) == (150, 150, 5)
    quality = {r.key: r for r in classify_quality(docs, "doc_id", "text", "source", "lang", labels).collect()}
    assert len(quality) == 604
    held_out = [i for i in range(600) if i % 3 == 0]
    for found in (rules, quality):
        good, junk = ([found[i].kept for i in held_out if (i % 23 > 0) == x] for x in (True, False))
        assert np.mean(good) >= 0.95 and np.mean(junk) <= 0.4
    none = labels.limit(0)
    assert classify_quality(docs, "doc_id", "text", "source", "lang", none).where("kept").count() == 604
    assert judge_documents(docs, "doc_id", "text", none).where("not kept").count() == 4
    assert judge_documents(nothing, "doc_id", "text", labels).count() == 0


def test_rules_learn_from_every_labelled_document(spark):
    values = [float(i % 97) for i in range(1000)]
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    assert [value_at(rows, "x", k) for k in (0, 5, 500, 999)] == [sorted(values)[k] for k in (0, 5, 500, 999)]
    # Made-up statistics of more documents than the trees need at least; each must be in one tree.
    few, many = (spark.range(n).select(F.col("id").alias("key"), *((F.col("id") + 1).alias(x) for x in STATISTICS)) for n in (300, 60_000))
    for docs, n in ((few, 300), (many, 60_000)):
        dealt = deal_over_trees(docs, n)
        assert dealt.select("n_words").distinct().count() == n
        assert dealt.groupBy("tree", "n_words").count().where("count > 1").isEmpty()
        assert dealt.groupBy("tree").count().agg(F.min("count")).first()[0] >= 200


def test_classifier_rejects_toxic_documents(spark):
    chance = random.Random(7)
    rows, labels = [], []
    for i in range(1200):  # made-up prose; toxic documents hold one made-up insult, bad ones are full of marks
        words = [chance.choice(["tree", "river", "stone", "walks", "slowly", "under"]) + chance.choice(["", "s", "y"]) for _ in range(150)]
        if i % 7 == 0:
            words[chance.randrange(150)] = chance.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(x + "##" * (i % 11 == 0) for x in words), "en", "s"))
        if i % 3:
            labels.append((i, int(i % 11 > 0), int(i % 7 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = classify_quality(docs, "doc_id", "text", "source", "lang", spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    kept = {r.key: r.kept for r in found.collect()}
    toxic, clean = ([kept[i] for i in range(0, 1200, 3) if i % 11 and (i % 7 == 0) == x] for x in (True, False))
    assert np.mean(toxic) <= 0.1 and np.mean(clean) >= 0.95


def test_licences(spark, nothing):
    rows = [(1, "Some text.\nlicensed under the APACHE license version 2.0\nmore"), (2, "Released under the\nMIT License."), (3, None), (4, "under the tree"), (5, "")]
    found = {r.key: (r.licence, r.dice) for r in find_licences(spark.createDataFrame(rows, "k bigint, t string"), "k", "t").collect()}
    assert found == {1: ("Apache-2.0", 1.0), 2: ("MIT", 1.0), 3: (None, None), 4: (None, None), 5: (None, None)}
    assert find_licences(nothing, "doc_id", "text").count() == 0


def test_licences_inside_lines_and_across_them(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    mit = next(x for name, x in NOTICES if name == "MIT" and len(x) > 500)
    rows = [(1, f"We like trees. {notice} Rivers are long."), (2, f"One more line here\nand then: {notice.replace('Apache ', 'Apache' + chr(10))} So\nit goes on."),
            (3, f"Copyright of the trees. {' '.join(mit.split())} And more text."), (4, "Licensed under the"), (5, "Apache License, Version 2.0.")]
    found = {r.key: (r.licence, r.dice) for r in find_licences(spark.createDataFrame(rows, "k bigint, t string").coalesce(1), "k", "t").collect()}
    assert found == {1: ("Apache-2.0", 1.0), 2: ("Apache-2.0", 1.0), 3: ("MIT", 1.0), 4: (None, None), 5: (None, None)}


def test_checksums_agree_with_spark(docs, rows):
    found = pack_documents(docs, "doc_id", "text", default_tokenizer(), 1 << 20).select("key", F.crc32("ids").alias("sum"), "start", "doc_tokens").where("start = 0")
    whole = {k: zlib.crc32(x) for k, x in _ids(rows).items()}
    assert sum(r.sum == whole[r.key] for r in found.collect()) >= len(rows) - 8 and os.environ["TOKENIZER_DIR"]
