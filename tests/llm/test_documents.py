"""Corpus operators against plain Python on small rows, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vulnsheet.llm import decontamination, exact_dedup, jaccard_join, language_model, mixing, substring_dedup
from vulnsheet.llm.licence_scan import LicenceAutomaton, licence_scan
from vulnsheet.llm.licences import PHRASES, TEMPLATES

SCHEMA = "doc_id long, text string, source string, part string, size int, digest string"
WORDS = [f"w{i}" for i in range(300)] + ["Ünï", "naïve", "漢字"]


def texts():
    """Invented word salad with copies, near copies, shared passages and odd white space."""
    rng = random.Random(5)
    draw = lambda n: rng.choices(WORDS, k=n)
    shared, base = draw(30), draw(120)
    out = [" ".join(draw(rng.randint(1, 90))) for _ in range(40)]
    out += [" ".join([*draw(rng.randint(0, 40)), *shared, *draw(rng.randint(0, 40))]) for _ in range(15)]
    for edits in (0, 0, 1, 1, 2, 3, 4, 5, 6):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        out.append("\n".join(copy) if edits == 1 else " ".join(copy))
    return [*out, None, "", " \t\n ", "one", "One", "two  words", "two words", "\x1fodd\x1cbytes here", " ".join(draw(5000))]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 - 5, text, f"s{i % 4}" if i % 5 else None) for i, text in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, lower=False):
    found = (text or "").encode().split()
    return [w.lower() for w in found] if lower else found


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_windows_of_earlier_documents_are_removed(docs, rows):
    width, first = 13, {}
    for i, text, _ in rows:
        found = words(text)
        for k in range(len(found) - width + 1):
            first.setdefault(tuple(found[k:k + width]), i)
    want = {}
    for i, text, _ in rows:
        found = words(text)
        cut = {k + j for k in range(len(found) - width + 1) if first[tuple(found[k:k + width])] < i for j in range(width)}
        want[i] = (b" ".join(w for k, w in enumerate(found) if k not in cut).decode(), len(found), len(cut))
    got = substring_dedup.remove_repeated_windows(docs, part_bytes=2000).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert any(r.n_removed for r in got)


def test_rows_without_id_come_last_for_repeated_windows(spark):
    passage = " ".join(WORDS[:13])
    df = spark.createDataFrame([(None, passage), (None, passage), (7, passage), (7, passage)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.remove_repeated_windows(df).collect())
    assert got == [(0, 13), (0, 13), (7, 0), (7, 0)]


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    norm = lambda t: re.sub(r"[ \t-\r]+", " ", t or "")
    for i, text, _ in rows:
        groups[norm(text)].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.doc_id: tuple(r)[1:] for r in exact_dedup.duplicate_groups(docs).collect()} == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_texts_are_compared_beyond_their_digest(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (None, "ab"), (3, "ab")], "doc_id long, text string")
    by_length = lambda text: F.length(text).cast("string")
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(df, by_length).collect()) == [1, 2]
    with pytest.raises(Exception, match="two texts share the digest"):
        exact_dedup.duplicate_groups(df, by_length).collect()


def test_similar_documents_are_linked(docs, rows):
    sets = {}
    for i, text, _ in rows:
        found = words(text, lower=True)
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = jaccard_join.near_duplicates(docs, part_bytes=4000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len({r.component_id for r in got}) <= len(got) - 6


def test_near_copies_link_whatever_their_ids(spark):
    text = lambda n: " ".join(f"word{i}" for i in range(n))
    for ids in ((1, 2), (1, 1 + (1 << 40)), (-5, (1 << 62) + 1)):
        docs = spark.createDataFrame([(ids[0], text(200)), (ids[1], text(200) + " more words")], "doc_id long, text string")
        assert {r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == {ids[0]}


def test_a_mixture_can_be_mixed_again(spark):
    docs = spark.createDataFrame([(k, "some words here", "ab"[k % 2], None) for k in range(40)], "doc_id long, text string, source string, mixture_shard string")
    once = mixing.mix(docs)
    assert once.columns == ["doc_id", "text", "source", "mixture_shard"]
    assert mixing.mix(once.dropDuplicates(["doc_id"])).count() > 0


def test_likelihood_matches_a_plain_model(docs, rows):
    strength, counts, pairs = 20.0, Counter(), Counter()
    held = lambda i: i % 4 == 0
    for i, text, _ in rows:
        if not held(i):
            found = [None, *words(text, lower=True), None]
            counts.update(found[1:])
            pairs.update(zip(found, found[1:]))
    total = sum(counts.values())
    chance = lambda w: (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))
    got = language_model.score_texts(docs.withColumn("held_out", F.col("doc_id") % 4 == 0), strength, part_bytes=3000).collect()
    assert len(got) == len(rows)
    text_of = {i: text for i, text, _ in rows}
    for r in got:
        found = [None, *words(text_of[r.doc_id], lower=True), None]
        steps = list(zip(found, found[1:]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(steps), sum(counts[w] > 0 for _, w in steps), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance(w)) for _, w in steps))
        assert r.score == pytest.approx(sum(math.log10((pairs[h, w] + strength * chance(w)) / (counts[h] + strength)) for h, w in steps))


def test_passages_and_their_places(spark, docs, rows):
    long_text = rows[-1][1].split()
    items = [(1, " ".join(long_text[100:125]).upper()), (2, "Two, words!"), (3, None), (4, "..."), (5, "not in any text at all"), (None, rows[45][1])]
    windows = defaultdict(set)
    for item, text in items:
        found = folded(text)
        for k in range(max(1, len(found) - 9)) if found else ():
            windows[tuple(found[k:k + 10])].add(item)
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        got = decontamination.mark_passages(docs, table, block_bytes=block_bytes).collect()
        assert len(got) == len(rows)
        for r in got:
            found, hit, ids = folded(r.text), set(), set()
            for window, owners in windows.items():
                for k in range(len(found) - len(window) + 1):
                    if tuple(found[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        ids |= owners
            assert (r.passages.n_words, r.passages.n_hit, set(r.passages["items"])) == (len(found), len(hit), ids)
            for span in r.passages.spans:
                assert folded(r.text[span.first_char:span.last_char + 1]) == found[span.first_word:span.last_word + 1]


def test_licence_wording(spark):
    # Invented files with real licence phrases.
    rows = [
        (1, "Foo\nLicensed under the Apache License, Version 2.0."), (2, "x under-the MIT license; under the mit License"), (3, "CC BY 4.0 or CC-BY-NC"),
        (4, "This work is licensed under the GNU General Public License, version 3."), (5, "the license of the software"), (6, None), (7, ""),
        (8, "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ]
    got = {r.doc_id: r.x for r in spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", licence_scan(F.col("text")).alias("x")).collect()}
    assert (got[1].n_phrases, got[1].first_word, got[1].phrase_labels) == (1, 4, ["apache-2"])
    assert (got[2].n_phrases, got[2].first_word, got[2].last_word, got[2].labels) == (2, 1, 5, ["mit"])
    assert got[3].phrase_labels == ["cc-by-nc"]
    assert (got[4].labels, got[4].phrase_labels, got[4].spans[0].coverage) == (["gpl-3"], [], 1.0)
    assert (got[5].labels, got[5].n_phrases) == ([], 0)
    assert (got[6].n_words, got[7].score) == (0, 0.0)
    assert got[8].labels == ["mit"] and 0.9 < got[8].score < 1


def test_sibling_licences_are_told_apart():
    # Invented files with real licence notices.
    gnu = ("This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software "
           "Foundation; either version {} of the License, or\n * (at your option) any later version.")
    only = "it under the terms of the GNU General Public License version 2 as\n# published by the Free Software Foundation."
    cc = "This work is licensed under a Creative Commons {} 4.0 International License."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.\n")
    third = "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software."
    disclaimer = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    cases = [
        (gnu.format("program", "General Public License", "2"), ["gpl-2"]), (gnu.format("program", "General Public License", "3"), ["gpl-3"]),
        (gnu.format("library", "Lesser General Public License", "2.1"), ["lgpl-2.1"]), (gnu.format("library", "Lesser General Public License", "3"), ["lgpl-3"]),
        (gnu.format("program", "Affero General Public License", "3"), ["agpl-3"]), (gnu.format("program", "General Public License", "1"), ["gpl"]),
        ("This program is free software; you can redistribute it and/or modify " + only, ["gpl-2"]),
        (cc.format("Attribution"), ["cc-by"]), (cc.format("Attribution-ShareAlike"), ["cc-by-sa"]), (cc.format("Attribution-NonCommercial"), ["cc-by-nc"]),
        ("Licensed under CC BY-SA 4.0", ["cc-by-sa"]), ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"]),
        (bsd + disclaimer, ["bsd-2"]), (bsd, ["bsd-2"]), (bsd + third + disclaimer, ["bsd-3"]), (bsd.split(":")[0], ["bsd"]),
        (bsd + disclaimer + " ... " * 9 + "x " * 9 + gnu.format("program", "General Public License", "2"), ["bsd-2", "gpl-2"]),
        ("Licensed under the Apache License, Version 1.1", []),
    ]
    automaton = LicenceAutomaton(TEMPLATES, PHRASES)
    for text, labels in cases:
        found = automaton.scan(text.encode())
        assert found["labels"] == labels and set(found["phrase_labels"]) <= set(labels), text


def test_mixture_meets_its_targets(docs, rows):
    plan = mixing.plan_mixture(docs, block_docs=4, shard_words=500).collect()
    assert len(plan) == len(rows)
    text_of = {i: text for i, text, _ in rows}
    taken, size, target = Counter(), Counter(), {}
    for r in plan:
        assert r["size"] == len(words(text_of[r.doc_id]))
        assert 0 <= r.copies <= 2 and len(r.shards) == r.copies
        taken[r.source] += r.copies * r["size"]
        size[r.source] += r["size"]
        target[r.source] = r.target
    weights = dict(zip(["s0", "s1", "s2", "s3", None], [3, 1, 2, 3, 1]))
    left, open_ = 1.5 * sum(size.values()), set(size)
    while full := {s for s in open_ if 2 * size[s] < left * weights[s] / sum(weights[x] for x in open_)}:
        left -= sum(2 * size[s] for s in full)
        open_ -= full
        assert all(target[s] == pytest.approx(2 * size[s]) for s in full)
    for s in open_:
        assert target[s] == pytest.approx(left * weights[s] / sum(weights[x] for x in open_))
    assert all(abs(taken[s] - target[s]) <= 60 for s in size if s != rows[-1][2])
    again = mixing.plan_mixture(docs.repartition(2), block_docs=4, shard_words=500).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    assert mixing.mix(docs, block_docs=4).count() == sum(r.copies for r in plan)


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.remove_repeated_windows(nothing), exact_dedup.duplicate_groups(nothing), exact_dedup.drop_duplicates(nothing),
        jaccard_join.near_duplicates(nothing), language_model.score_texts(nothing.withColumn("held_out", F.lit(False))),
        decontamination.mark_passages(nothing, items), mixing.plan_mixture(nothing), mixing.mix(nothing),
    ):
        assert result.count() == 0
