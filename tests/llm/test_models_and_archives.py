"""Learned models on held-out rows, and web archives written and read back."""

import base64
import hashlib
import random
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from vulnsheet.llm import language_id, quality, warc


def syllables(rng, kind, n):
    return " ".join("".join(rng.choices(kind, k=rng.randint(1, 4))) for _ in range(n))


def test_language_samples_are_drawn_in_two_steps(spark):
    docs = spark.range(3000).select(F.when(F.col("id") % 10 < 8, "xa").otherwise("xb").alias("lang"), F.col("id").alias("doc_id"))
    got = language_id.drawn(docs.union(docs), 50, buckets=4)
    want = []
    for lang in ("xa", "xb"):
        want += docs.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id")).limit(50).collect()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))
    # the window over a whole language reads what the windows over its buckets leave
    steps = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert len(steps) == 2 and "bucket" in steps[1] and "bucket" not in steps[0]


def test_languages_of_unseen_documents(spark):
    rng = random.Random(2)
    kinds = {"xa": ["ba", "lo", "mi", "é"], "xb": ["sch", "ung", "ei", "ß"], "xc": ["th", "ing", "er", "ow"]}  # invented languages
    rows = [(i, syllables(rng, kinds[lang], 30), lang) for i, lang in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 90"))
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-3, "12 34 ² _ !", "")], docs.schema)
    got = docs.where("doc_id >= 90").union(odd).select("doc_id", "lang", language_id.language_of(F.col("text"), model).alias("x")).collect()
    assert all(r.x.lang == (r.lang or "und") and 0 <= r.x.score <= 1 for r in got)
    untrained = language_id.train(docs.where("false"))
    assert docs.select(language_id.language_of(F.col("text"), untrained).alias("x")).where("x.lang <> 'und'").count() == 0


def test_quality_of_unseen_documents(spark):
    rng = random.Random(3)
    kinds = ["th", "er", "in", "at", "on"]  # invented prose; every third text is corrupted on purpose
    rows = [(i, syllables(rng, kinds, 60) if i % 3 else " ".join(f"{w}$#%" for w in syllables(rng, kinds, 60).split())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.learn_rules(docs.where("doc_id < 150"), labels)
    assert quality.describe(model)
    got = docs.select("doc_id", quality.quality_score(quality.statistics(F.col("text")), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.7) == (r.doc_id % 3 != 0) for r in got if r.doc_id < 900)
    assert quality.learn_rules(docs, labels.where("false")) == (0.0, {})
    assert quality.learn_rules(docs, labels.where("quality = 1"))[0] > 1


def archive(spark, tmp_path, pages, **options):
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    return warc.read_archives(spark, warc.write_archives(pages, folder, **options)).collect()


def test_archives_return_every_page(spark, tmp_path):
    rng = random.Random(4)
    htmls = [f"<html><p>{syllables(rng, ['a', 'be', 'ç'], 50)}</p></html>" for _ in range(60)]
    rows = [(i, f"http://example.com/{i}?q=a b\n", htmls[i % 45]) for i in range(200)] + [(500, None, None), (501, "", ""), (502, "x", "\r\n\r\n" * 9), (503, "big", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    same = defaultdict(list)
    for page, _, html in rows:
        same[html or ""].append(page)
    for options in ({}, {"min_bytes": 10}, {"file_bytes": 2000, "sample_bytes": 500}):
        got = archive(spark, tmp_path, pages, **options)
        assert len(got) == len(rows)
        for r in got:
            page = int(r.record_id.removeprefix("<urn:page:")[:-1])
            html = next(h or "" for p, _, h in rows if p == page)
            last = max(same[html]) if len(html.encode()) >= options.get("min_bytes", 0) else page
            assert r.payload_bytes == len(html.encode())
            assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
            assert (r.record_type, r.refers_to) == (("response", None) if last == page else ("revisit", f"<urn:page:{last}>"))
            assert r.payload == (html.encode() if last == page else None)


def test_empty_archive(spark, tmp_path):
    assert archive(spark, tmp_path, spark.createDataFrame([], "page_id long, url string, html string")) == []
