"""Quality rules and licence notices against plain versions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.llm import licenses, quality_rules
from tests.llm.rows import no_documents, odd_documents, prose

TEXTS = ["a b c a b c a b c", "x y z\nx y z\n\n \t\n\nx y z ", "the the the the", "a b c d a b c", "#$ one | two\x0bthree\x1cfour five", "p q"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for held in places.values() if len(held) > 1 for i in held for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_match_a_plain_version(spark):
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(TEXTS, 70)), "doc_id long, text string"))
    counts = quality_rules.rule_counts(docs, [0.0])
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r) for r in counts.select(*columns).collect()) == sorted(plain_counts(r["text"]) for r in docs.collect())
    assert quality_rules.rule_counts(no_documents(spark), [0.0]).count() == 0


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    good = [(i, prose(i, 300, 200), 1) for i in range(80)]
    junk = [(i, " ".join(w + "%%" for w in prose(i, 300, 200).split()), 0) for i in range(80, 110)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    ratios = quality_rules.fit_ratios(docs.select("doc_id", "text"), docs.where("doc_id % 4 > 0").select("doc_id", "quality"))
    judged = quality_rules.judged(quality_rules.rule_counts(docs, ratios)).collect()
    assert {r["id"] for r in judged if r["ratio"] >= quality_rules.LEAST_RATIO} == set(range(80))
    assert set(quality_rules.fit_ratios(no_documents(spark), docs.select("doc_id", "quality"))) == {0.0}


def test_slots_follow_the_trusted_text(spark):
    found = []
    for n in (20, 80):
        docs = spark.createDataFrame([(i, prose(i, 300), 1) for i in range(n)], "doc_id long, text string, quality int")
        found.append(len(quality_rules.fit_ratios(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))))
    assert found == [512, 2048]
    assert quality_rules.slots_for(0) == 1


def test_neighbouring_slots_are_counted_in_one_row(spark):
    texts = odd_documents(spark).select(F.coalesce("text", F.lit("")).alias("text"))
    held = [r[0] for r in texts.select(quality_rules.word_hashes(quality_rules.words_of(F.col("text")))).collect()]
    pairs = [(a, b) for words in held for a, b in zip(words, [*words[1:], None])]
    pairs = spark.createDataFrame(pairs, "a long, b long").select("a", F.xxhash64("a", "b")).collect()
    for slots in (1, 8, 1 << 10):
        expected = [0] * slots
        for hashed in (x for pair in pairs for x in pair):
            expected[hashed & (slots - 1)] += 1
        rows = quality_rules.slot_counts(texts, slots).orderBy("part").collect()
        assert [n for row in rows for n in row[1:]] == expected
        assert len(rows) == max(1, slots // quality_rules.SLOTS_A_ROW)
    assert quality_rules.slot_counts(no_documents(spark), 64).count() == 0


def notices(spark, texts: list[str | None]) -> list[list[str]]:
    words = licenses.normal_words(F.lower(F.coalesce("text", F.lit(""))))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", words.alias("words"))
    return [[x["label"] for x in r[1]] for r in rows.select("id", licenses.notices(F.col("words"))).orderBy("id").collect()]


def test_specific_notices_take_the_place_of_general_ones(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0. See http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "Under the Apache License. Also under the\nApache License 2.0!",
        "Creative Commons Attribution-ShareAlike 4.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "an ordinary text about rights and permits",
        None,
    ]
    found = [set(x) for x in notices(spark, texts)]
    assert found == [{"apache-2.0"}, {"gpl-2.0"}, {"apache", "apache-2.0"}, {"cc-by-sa"}, {"mit"}, set(), set()]


def test_short_names_of_licences(spark):
    texts = {
        "BSD 3-Clause License": "bsd-3-clause",
        "This is released under the Apache-2.0 license.": "apache-2.0",
        "Licensed under MIT.": "mit",
        "licensed under the MIT-0": "mit-0",
        "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "Distributed under the terms of the BSD-2-Clause licence": "bsd-2-clause",
    }
    assert notices(spark, list(texts)) == [[label] for label in texts.values()]


def examples(pattern: str) -> set[str]:
    """Texts that a rule's pattern matches: every alternative, with the first and last character of each class."""

    def read(i: int) -> tuple[set[str], int]:
        done, now = set(), {""}
        while i < len(pattern) and pattern[i] != ")":
            if pattern[i] == "|":
                done, now, i = done | now, {""}, i + 1
                continue
            if pattern[i] == "(":
                part, i = read(i + 3 if pattern.startswith("(?:", i) else i + 1)
            elif pattern[i] == "[":
                end = pattern.index("]", i)
                part, i = {pattern[i + 1], pattern[end - 1]}, end
            else:
                part = {pattern[i]}
            times = re.compile(r"[?*+]|\{(\d+)(,\d+)?\}|").match(pattern, i + 1)
            if times[0] in ("?", "*"):
                part = part | {""}
            elif times[1]:
                part = {x * int(times[1]) for x in part}
            now, i = {x + y for x in now for y in part}, times.end()
        return done | now, i

    pattern = pattern.removeprefix("(?<= )").removesuffix("(?= )")
    return read(0)[0]


def test_every_text_that_a_rule_matches_has_its_keyword_and_a_hint():
    assert len(licenses.rules()) > 200
    for rule in licenses.rules():
        for text in examples(rule.pattern):
            assert re.search(rule.pattern, f" {text} "), (rule, text)
            assert rule.keyword in text, (rule, text)
            assert any(hint in text for hint in licenses.HINTS), (rule, text)
    assert all(any(hint in phrase for hint in licenses.HINTS) for phrase in licenses.PHRASES)


def test_keywords_are_found_word_by_word(spark):
    for rule in licenses.rules():
        if rule.keyword not in licenses.WORD_PARTS:
            assert all(rule.keyword in text.split(" ") for text in examples(rule.pattern)), rule
    texts = {
        "Submitted to the accounts": set(),
        "mit MIT (mit) cc": {"mit", "cc"},
        "GPLv3, unauthorised; WARRANTIES": {"gpl", "unauthori", "warrant"},
        "": set(),
        " -- ": set(),
    }
    words = licenses.normal_words(F.lower("text"))
    rows = spark.createDataFrame([(text,) for text in [*texts, *texts]], "text string").select("text", licenses.keywords_in(words).alias("found")).collect()
    assert [(r["text"], set(r["found"])) for r in rows] == [*texts.items(), *texts.items()]


def test_phrase_places(spark):
    text = "All rights reserved -- CC-BY, cc by; all rights\nreserved"
    words = licenses.normal_words(F.lower(F.lit(text)))
    row = spark.range(1).select(*[licenses.phrase_places(words, p).alias(p) for p in licenses.PHRASES]).first()
    assert [tuple(x) for x in row] == [(2, 3, 5), (0, None, None), (2, 0, 7)]
    # Letters of a phrase inside longer words are no phrase.
    row = spark.range(1).select(*[licenses.phrase_places(F.lit(" acc bye "), p).alias(p) for p in licenses.PHRASES]).first()
    assert [tuple(x) for x in row] == [(0, None, None)] * 3
