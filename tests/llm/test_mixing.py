"""Mixing sources: targets, exact quotas, disjoint draws."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import mixing
from tests.llm.rows import no_documents, odd_documents, prose


def documents(spark):
    rows = [(i, prose(i, 5 + i * 37 % 400), f"s{i % 5}" if i % 3 else "hot") for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)


def test_targets_stop_at_the_cap_and_the_excess_is_shared():
    assert mixing.capped_targets([100, 10, 100], [1, 2, 3]) == [45.0, 30.0, 135.0]
    assert mixing.capped_targets([0, 0], [1, 2]) == [0.0, 0.0]
    assert mixing.capped_targets([], []) == []
    assert sum(mixing.capped_targets([5, 7, 9000, 3], [3, 1, 1, 2])) == pytest.approx(9015)


def test_shards_split_all_draws_without_overlap():
    draws = np.array([40, 0, 7, 1000])
    held = [mixing.shard_quotas(draws, 13, shard, 3) for shard in range(13)]
    for source, count in enumerate(draws):
        spans = sorted((int(f[source]), int(n[source])) for f, n in held if n[source])
        assert sum(n for _, n in spans) == count
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:], strict=False))
    sizes = [int(n.sum()) for _, n in held]
    assert max(sizes) - min(sizes) <= 4


def test_each_source_gets_its_target(spark):
    docs = documents(spark)
    all_docs, taken = mixing.mix(docs, block_words=500, shard_words=4000)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in all_docs.collect()}
    size = {r["id"]: (r["source"], r["size"]) for r in all_docs.collect()}
    rows = taken.collect()
    words, by_doc = defaultdict(int), defaultdict(int)
    for row in rows:
        words[size[row["id"]][0]] += row["words"]
        by_doc[row["id"]] += row["words"]
    assert {s: round(t) for s, (t, _) in targets.items()} == words
    assert all(n <= 3 * size[i][1] for i, n in by_doc.items())
    assert len({(r["id"], r["pass"]) for r in rows}) == len(rows)
    assert len({r["shard"] for r in rows}) > 5
    again = mixing.mix(docs.repartition(3), block_words=500, shard_words=4000)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_documents_are_mixed_whole_and_in_random_order(spark, scratch):
    docs = documents(spark)
    taken = mixing.mix(docs, block_words=500, shard_words=4000)[1].collect()
    mixed = mixing.mixed_documents(docs, block_words=500, shard_words=4000)
    mixed.write.parquet(f"{scratch}/mixed")
    rows = spark.read.parquet(f"{scratch}/mixed").select("*", "_metadata.file_name", "_metadata.row_index").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["id"] for r in taken if 2 * r["words"] >= r["size"])
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(whole[r["doc_id"]] == r["text"] for r in rows)
    place = {(r["id"], r["shard"]): r["place"] for r in taken}
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["file_name"], r["row_index"]))]
    assert len(place) > 300 and order != sorted(order)
    # Copies of a document are spread: hardly any stand next to each other.
    assert sum(a == b for a, b in zip(order, order[1:])) < len(order) / 50


def test_odd_rows(spark):
    docs = odd_documents(spark)
    all_docs, taken = mixing.mix(docs)
    assert all_docs.count() == docs.count()
    assert {r["id"] for r in taken.collect()} <= {1, 5, 6, 7, None}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).count() == taken.where("2 * words >= size").count()
    assert [part.count() for part in mixing.mix(no_documents(spark))] == [0, 0]
