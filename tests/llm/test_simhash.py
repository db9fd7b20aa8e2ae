"""SimHash fingerprints and near-duplicate groups against brute-force versions."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from tests.llm.rows import no_documents, odd_documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for white in "\t\n\v\f\r":
        words = words.replace(white, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_fingerprints_match_a_plain_version(spark):
    rows = odd_documents(spark).select("text", simhash.fingerprint("text").alias("fp")).collect()
    for row in rows:
        assert row["fp"] % (1 << 64) == plain_fingerprint(row["text"])


def test_keys_are_shared_by_all_fingerprints_two_bits_apart():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    flips = [1 << a | 1 << b for a, b in itertools.combinations_with_replacement(range(64), 2)]
    for one in base:
        held = simhash.GolayKeys.keys(np.array([one]))[0]
        near = simhash.GolayKeys.keys(one ^ np.array(flips, np.uint64))
        assert all(np.isin(held, keys).any() for keys in near)


def test_groups_match_brute_force_with_and_without_crowded_keys(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(0, 1 << 62, 30)]
    for centre in prints[:4]:
        prints += [centre ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 5))) for _ in range(60)]
    prints = sorted(set(prints), key=lambda x: xxhash.xxh64_intdigest(str(x)))
    rows = spark.createDataFrame([(x - (x >> 63 << 64), i) for i, x in enumerate(prints)], "fp long, node long")
    for crowded in (3, 1000):
        stars = simhash.settled_stars(simhash.linked_fingerprints(rows, crowded)).collect()
        found = list(range(len(prints)))
        for star in stars:
            found[star["a"]] = star["b"]
        assert found == plain_groups(prints)


def test_copies_share_a_group_and_odd_rows_stay(spark):
    text = prose(50, 300)
    rows = [(30, text), (10, text + " "), (20, prose(51, 300)), (11, text)]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    groups = {row["id"]: row["component"] for row in found if row["id"] is not None}
    assert groups == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7, 10: 10, 11: 10, 30: 10, 20: 20}
    kept = simhash.first_of_each_group(docs).select("doc_id").collect()
    assert sorted((row[0] for row in kept), key=str) == [1, 1, 10, 2, 20, 5, 6, 7, None]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == 0
    assert simhash.first_of_each_group(no_documents(spark)).agg(F.count("*")).first()[0] == 0
