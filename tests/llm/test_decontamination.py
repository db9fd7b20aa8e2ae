"""Benchmark passages in documents: exact places, edited copies, clean texts."""

from __future__ import annotations

import random

import pyarrow as pa

from quarry.llm import decontamination
from tests.llm.rows import no_documents, odd_documents, prose

ITEMS = [prose(100 + i, 14 + i % 45) for i in range(120)]


def plain_distance(item: list[str], words: list[str]) -> int:
    """Least edits between the item and any run of ``words``, by the whole table."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_matches_the_whole_table():
    rng = random.Random(4)
    for _ in range(300):
        item = [rng.randrange(5) for _ in range(rng.randrange(1, 12))]
        words = [rng.randrange(5) for _ in range(rng.randrange(0, 25))]
        masks = {word: sum(1 << i for i, x in enumerate(item) if x == word) for word in item}
        assert decontamination.closest_end(masks, len(item), words)[0] == plain_distance(item, words)


def test_edited_passages_are_found_and_others_are_not():
    rng, items = random.Random(2), decontamination.index_items(ITEMS)
    texts = []
    for i, item in enumerate(ITEMS):
        words = item.split()
        for _ in range(max(1, len(words) // 10)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
        texts.append(prose(500 + i, 90) + ". " + " ".join(words).title() + "!\n" + prose(900 + i, 40))
    found = decontamination.find_items(items, pa.array(texts))
    assert sum(i in {m["item"] for m in ms} for i, ms in enumerate(found)) >= 0.95 * len(ITEMS)
    assert all(m["item"] == i for i, ms in enumerate(found) for m in ms)
    assert not any(decontamination.find_items(items, pa.array([prose(i, 400) for i in range(2000, 2050)])))


def test_recall_at_the_largest_distance_does_not_depend_on_length():
    rng = random.Random(3)
    for n in (10, 15, 21, 23, 29, 38, 60, 100, 200):
        texts, items = [], [prose(3000 + 1000 * n + i, n, 3000) for i in range(150)]
        for item in items:
            words = item.split()
            for _ in range(n // 5):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
            texts.append("before it " + " ".join(words) + " and behind")
        found = decontamination.find_items(decontamination.index_items(items), pa.array(texts))
        assert sum(i in {m["item"] for m in ms} for i, ms in enumerate(found)) >= 0.93 * len(items), n


def test_short_items_are_found_as_they_stand():
    items = ["what is the capital of France", "yes", "two words", "法国首都是哪里", "请问法国的首都是哪一个城市，有多少人住在那里呢", "ประเทศฝรั่งเศสมีเมืองหลวงชื่อว่าอะไร", "", None]
    texts = [
        "Q: What is the capital of France? Yes, two words.",
        "what is the capital city of France",
        "what is the capital of",
        "France",
        "问题：法国首都是哪里？巴黎",
        "他说请问法国的首都是哪一个大城市，有多少人住在那里呢。",
        "ถาม ประเทศฝรั่งเศสมีเมืองหลวงชื่อว่าอะไร ตอบ",
        "",
    ]
    found = decontamination.find_items(decontamination.index_items(items), pa.array(texts))
    assert [[texts[i][m["start"] : m["end"]] for m in ms] for i, ms in enumerate(found)] == [
        ["What is the capital of France"], [], [], [], ["法国首都是哪里"], ["请问法国的首都是哪一个大城市，有多少人住在那里呢"], [items[5]], [],
    ]
    assert [m["edits"] for ms in found for m in ms] == [0, 0, 1, 0]


def test_repeated_short_items_match_a_plain_search():
    rng = random.Random(8)
    items = [" ".join(rng.choices("abc", k=rng.randrange(4, 8))) for _ in range(40)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(0, 60))) for _ in range(60)]
    found = decontamination.find_items(decontamination.index_items(items), pa.array(texts))
    places = lambda text, item: [i for i in range(0, len(text), 2) if text.startswith(item, i)]
    for text, matches in zip(texts, found, strict=True):
        assert sorted((m["item"], m["start"]) for m in matches) == [(i, at) for i, item in enumerate(items) for at in places(text, item)]


def test_places_and_odd_rows(spark):
    benchmark = spark.createDataFrame([(7, ITEMS[0]), (8, ITEMS[0]), (9, None), (10, "too short")], "item_id long, text string")
    text = "é " + prose(1, 30) + " — " + ITEMS[0].upper() + ", " + prose(2, 9)
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame([(50, text)], "doc_id long, text string"))
    rows = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted((r["id"], r["item_id"], text[r["start"] : r["end"]], r["edits"]) for r in rows) == [(50, 7, ITEMS[0].upper(), 0), (50, 8, ITEMS[0].upper(), 0)]
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.count() == docs.count() - 1 and kept.columns == docs.columns
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.benchmark_passages(no_documents(spark), benchmark).count() == 0


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    benchmark = spark.createDataFrame(list(enumerate(ITEMS[:5])), "item_id long, text string")
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ITEMS[:5])], "doc_id long, text string")
    assert sorted((r["id"], r["item_id"]) for r in decontamination.benchmark_passages(docs, benchmark).collect()) == [(i, i) for i in range(5)]
