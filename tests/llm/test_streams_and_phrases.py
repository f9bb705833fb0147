"""Token streams, importance resampling and phrase mining against plain versions on small texts, all of
them made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from telemart.llm import bpe, collocations, concatenation, importance, rows

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@needs_tokenizers
@pytest.mark.parametrize("size", [8, 64])
def test_stream_is_cut_without_loss_or_padding(texts, size):
    docs = [(1, None), (2, "a b c"), (2, "a b c"), (3, "one two three " * 200), (4, "")]
    docs += [(i, "word " * (i % 9)) for i in range(5, 90)]
    stream = concatenation.concatenate(texts(docs).repartition(5), TOKENIZERS, size=size)
    ids = bpe.encoding(bpe.rank_path(TOKENIZERS))
    want = Counter(np.array(ids.encode_ordinary(t or "") + [1], "<u4").tobytes() for _, t in docs)
    whole = {r.sequence_id: r.ids for r in stream.sequences().collect()}
    pieces = sorted(stream.pieces().collect(), key=lambda p: (p.sequence_id, p.offset))
    lengths = [len(whole[i]) // 4 for i in sorted(whole)]
    assert sorted(whole) == list(range(len(whole))) and sum(lengths) == stream.total
    assert all(n == size or n & n - 1 == 0 for n in lengths) and lengths.count(size) >= len(lengths) - 6
    found, ends = Counter(), Counter()
    text = b""
    for p in pieces:
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        part = whole[p.sequence_id][4 * p.offset:4 * (p.offset + p.length)]
        assert zlib.crc32(part) == p.ids_crc32 and len(text) == 4 * p.start
        text += part
        if len(text) == 4 * p.doc_tokens:
            found[text], text = found[text] + 1, b""
    assert found == want and not text


@needs_tokenizers
def test_empty_table_gives_an_empty_stream(texts):
    stream = concatenation.concatenate(texts([(1, "x")]).where("doc_id > 1"), TOKENIZERS)
    assert stream.total == 0 and stream.pieces().count() == stream.sequences().count() == 0


@needs_tokenizers
def test_a_million_spaces_before_a_word(texts):
    text = "a" + " " * 1_000_000 + "b"
    ids = bpe.encode_texts(texts([(1, text)]), TOKENIZERS)
    assert bytes(bpe.decode_ids(ids, TOKENIZERS).first().decoded).decode() == text


def test_positions_do_not_depend_on_how_a_table_is_split(spark, texts, tmp_path):
    path = str(tmp_path / "t")
    texts([(i, f"t{i}") for i in range(3000)]).repartition(3).write.parquet(path)
    table = spark.read.parquet(path)
    before = {r.doc_id: r[rows.ROW] for r in rows.numbered(table).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert {r.doc_id: r[rows.ROW] for r in rows.numbered(table).collect()} == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(set(before.values())) == 3000
    twice = rows.numbered(table.union(table))
    assert len({r[rows.ROW] for r in twice.collect()}) == 6000


def word_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def test_crc_of_any_part_from_two_prefixes():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    places = np.sort(rng.integers(0, 5001, 60))
    prefix = importance.running_crcs(data, places)
    since, until = np.triu_indices(len(places))
    crc = prefix[until] ^ importance.shifted(prefix[since] ^ 0xFFFFFFFF,
                                             places[until] - places[since]) ^ 0xFFFFFFFF
    assert crc.tolist() == [zlib.crc32(data[places[a]:places[b]].tobytes())
                            for a, b in zip(since, until)]


def test_draw_equals_plain_version(texts):
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices(["The", "river,", "Été", "x9", "9", "old-mill", "#"], k=i)))
            for i in range(120)]
    docs += [(200, None), (201, ""), (202, "z" * 40_000 + " a b"), (119, docs[119][1])]
    target = [(1, "the river the old mill " * 5), (2, None)]
    drawn = importance.resample(texts(docs), texts(target), percent=30)
    runs = [word_runs(t) for _, t in docs]
    source, wanted = (Counter(zlib.crc32(f.encode()) % 10_000 for fs in many for f in fs)
                      for many in ([fs for fs, _ in runs], [word_runs(t)[0] for _, t in target]))
    s, t = source.total(), wanted.total()

    def gain(feature):
        b = zlib.crc32(feature.encode()) % 10_000
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000)
                                          / ((source[b] + 1) * (t + 10_000))))

    want = []
    for (i, _), (found, n) in zip(docs, runs):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, n, len(found), weight, weight + noise))
    order = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = [(*r, k + 1) for k, r in enumerate(order[:len(order) * 30 // 100])]
    got = [tuple(r) for r in drawn.select("doc_id", "n_words", "n_features", "weight", "score",
                                          "rank").collect()]
    assert sorted(r[:5] for r in got) == sorted(want)
    assert sorted(r for r in got if r[5]) == sorted(ranks)


def plain_collocations(docs, least, most_words, best):
    counts, n = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, most_words + 1)
                          for i in range(len(words) - k + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        score, k, left, right = min(
            (10 ** 6 * a * a // (x * y), k, x, y) for k in range(1, len(words))
            for x, y in [(counts[lang, *words[:k]], counts[lang, *words[k:]])])
        covers = [c for (other, *more), c in counts.items() if other == lang and c >= least
                  and len(more) == len(words) + 1 and words in (more[1:], more[:-1])]
        if all(100 * c < 50 * a for c in covers):
            found.append((lang, " ".join(words), a, left, right, n[lang], score))
    ranked = []
    for lang in n:
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        ranked += [(lang, i + 1, *f[1:]) for i, f in enumerate(own[:best])]
    return sorted(ranked)


@pytest.mark.parametrize("most_words", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, monkeypatch, most_words):
    # Small limits, so that blocks, tiles, parts and merges all occur several times.
    for name, value in {"BLOCK": 3000, "SLICE": 100, "SIDE": 4, "GRID": 2, "PART_TOKENS": 100,
                        "FAN_IN": 2}.items():
        monkeypatch.setattr(collocations, name, value)
    rng = random.Random(5)
    words = ["New", "york", "city", "the", "Über", "a", "b,", "c.", "d\n", "new\tyork", "x;y", "\x0b", "z"]
    docs = [(rng.choice(["en", "en", "de", None]), " ".join(rng.choices(words, k=80)))
            for _ in range(150)] + [("fr", None), ("en", ""), ("fr", "rare words")]
    frame = spark.createDataFrame([(a, b, 1, "x") for a, b in docs],
                                  "lang string, text string, n int, phrase string").repartition(6)
    got = collocations.collocations(frame, 10, most_words, 50, 40)
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, 10, most_words, 40)
    assert collocations.collocations(frame.where("n > 1")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.zipf(1.3, 300_000), 20_000) - 1 for _ in range(2))
    keys, n = collocations.count_pairs(first, second, 20_000)
    want, counts = np.unique(first * 20_000 + second, return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == want).all() and (n[order] == counts).all()
