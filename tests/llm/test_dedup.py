"""Deduplication operators against brute force over small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemart.llm import exact_dedup, line_dedup, rows, simhash
from telemart.llm.components import connected_components

ODD = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (9, "a b"), (4, "A b"), (None, "z"), (5, "q " * 90_000)]


def test_filters_merge_losslessly():
    rng = np.random.default_rng(1)
    bits, parts, total = 30, [], {}
    for _ in range(4):
        keys, n = np.unique(rng.integers(0, 1 << 42, 500, np.uint64) % np.uint64(700 << 30),
                            return_counts=True)
        for k, c in zip(keys.tolist(), n.tolist(), strict=True):
            total[k] = total.get(k, 0) + c
        parts.append(exact_dedup.QuotientFilter.build(keys, n, bits))
    merged = exact_dedup.QuotientFilter.merge(parts + parts[:1], bits)
    for k, c in zip(parts[0].keys(bits).tolist(), parts[0].counts.tolist(), strict=True):
        total[k] += c
    assert dict(zip(merged.keys(bits).tolist(), merged.counts.tolist(), strict=True)) == total


def test_exact_duplicates_of_odd_rows(texts):
    rows = exact_dedup.exact_duplicates(texts(ODD)).collect()
    assert len(rows) == len(ODD)
    by_id = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert by_id == {(1, 2, 2), (2, 2, 2), (3, 9, 3), (9, 9, 3), (4, 4, 1), (None, None, 1), (5, 5, 1)}
    assert sorted(r.doc_id or 0 for r in rows if r.kept) == [0, 2, 4, 5, 9]
    repeated = texts([(7, "same"), (7, "same"), (7, "same")])
    assert exact_dedup.drop_exact_duplicates(repeated).count() == 1
    assert exact_dedup.drop_exact_duplicates(texts(ODD)).columns == texts(ODD).columns


@pytest.mark.parametrize("pair_group", [0, 2, 16])
def test_near_links_connect_what_pairs_connect(spark, pair_group):
    rng = random.Random(3)
    values = [0]
    for _ in range(250):  # chains of small steps, and crowds around one value
        start = rng.choice([values[-1], values[0], rng.getrandbits(64)])
        values.append(start ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = sorted(set(values))
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            parent[root(a)] = root(b)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(
        simhash.near_links(frame, pair_group=pair_group)).collect()}
    for a, b in combinations(values, 2):
        same = found.get(signed(a), signed(a)) == found.get(signed(b), signed(b))
        assert same == (root(a) == root(b))


def test_near_duplicates_of_odd_rows(texts):
    rows = simhash.near_duplicates(texts(ODD)).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {
        (1, 1), (2, 1), (3, 3), (9, 3), (4, 3), (None, None), (5, 5)}
    assert simhash.drop_near_duplicates(texts(ODD)).count() == 4
    assert simhash.near_duplicates(texts([])).count() == 0


def test_repeated_lines_equal_brute_force(texts):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(60)]
    for line in lines[:40]:
        changed = line.split()
        if changed:
            changed[rng.randrange(len(changed))] = "new"
        lines.append(" ".join(changed))
    docs = [(i, "\n".join(rng.sample(lines, 5))) for i in range(40)] + [(99, None), (100, "")]
    earlier, expected = [], {}
    for i, text in docs:
        expected[i] = []
        for n, line in enumerate((text or "").split("\n")):
            own = set(line.split())
            if own and any(5 * len(own & e) >= 4 * len(own | e) for e in earlier):
                expected[i].append(n)
            if own:
                earlier.append(own)
    found = {r.doc_id: r.removed for r in line_dedup.repeated_lines(texts(docs)).collect()}
    assert found == expected
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(texts(docs)).collect()}
    assert left[0] == "\n".join(x for n, x in enumerate(docs[0][1].split("\n"))
                                if n not in expected[0]) and left[99] is None


def test_words_with_equal_short_hashes_are_no_match(texts):
    same = " one two three four five six seven"
    docs = [(1, "w2081720" + same), (2, "w641701" + same)]  # 7 of 9 words; the others' hashes agree in part
    assert [r.removed for r in line_dedup.repeated_lines(texts(docs)).collect()] == [[], []]


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        blocks = disk.getAllBlocks().mkString(" ").split()
        return {name for name in blocks if name.startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(rows.FREE_SHUFFLES)
    counts = rows.tabled(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    assert not shuffled() - before
    assert counts.count() == 100 and spark.conf.get(rows.FREE_SHUFFLES) == setting
