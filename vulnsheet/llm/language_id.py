"""Language identification by words, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def letter_words(text: bytes) -> list[str]:
    return LETTERS.findall(text.decode("utf-8", "replace").lower())


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between its edges."""
    marked = f"^{word}$"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class LanguageModel(dict):
    """Maps a word to its row of per-language log frequencies.

    Rows of known words come from training. The row of an unseen word is made at first sight: the
    mean over its longest character n-grams that are known, or else over shorter ones. These rows
    are kept up to ``room``; then they are dropped and made again when needed.
    """

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], gram_rows: list[dict[str, np.ndarray]], room: int = 200_000):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.languages, self.known = languages, len(words)
        self.rows = np.zeros((len(words) + room, len(languages)), np.float32)
        if words:
            self.rows[:len(words)] = np.stack(list(words.values()))
        # For n-grams of each size, longest first: their places in a table of rows.
        self.grams = [(size, dict(zip(g, range(len(g)), strict=True)), np.stack(list(g.values()))) for size, g in enumerate(gram_rows, 1) if g][::-1]
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        row = self.known + len(self.unseen)
        self.rows[row] = 0
        for size, places, rows in self.grams:
            found = [place for g in grams(word, size) if (place := places.get(g)) is not None]
            if found:
                self.rows[row] = rows[found].sum(axis=0) / len(found)
                break
        self[word] = row
        self.unseen.append(word)
        return row

    def predict(self, text: bytes) -> tuple[str, float]:
        words = letter_words(text)
        if not self.languages or not any(map(str.isalpha, chain.from_iterable(words))):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        step = len(self.rows) - self.known
        for at in range(0, len(words), step):
            part = words[at:at + step]
            if self.known + len(self.unseen) + len(part) > len(self.rows):
                for word in self.unseen:
                    del self[word]
                self.unseen.clear()
            total += self.rows[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def drawn(labelled: DataFrame, docs_per_language: int, buckets: int = 64) -> DataFrame:
    """``lang`` and ``doc_id`` of the documents of each language whose ids have the smallest hashes.

    The smallest of each bucket of hashes are found first, so that the task that ranks a whole
    language gets a bounded number of rows.
    """
    ids = labelled.select("lang", "doc_id").distinct().withColumn("hash", F.xxhash64("doc_id"))
    ids = ids.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    for group in (["lang", "bucket"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash", "doc_id")
        ids = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language).drop("n")
    return ids.select("lang", "doc_id")


def train(docs: DataFrame, docs_per_language: int = 2000, vocabulary: int = 30_000, max_gram: int = 5) -> tuple[list[str], dict[str, np.ndarray], list[dict[str, np.ndarray]]]:
    """Languages, word rows and n-gram rows (by size) learned from ``text`` and ``lang``.

    Reads at most ``docs_per_language`` documents of each language, drawn by a hash of ``doc_id``.
    Spark counts their words and n-grams; the model keeps the ``vocabulary`` most frequent items of
    each language and size. These bounds limit what reaches the driver and the tasks.
    """
    labelled = docs.where("lang is not null and text is not null")
    sample = labelled.join(F.broadcast(drawn(labelled, docs_per_language)), ["lang", "doc_id"]).select("lang", F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found.setdefault(lang.as_py(), Counter()).update(letter_words(text.as_py()))
            for lang, words in found.items():
                items = Counter({(0, w): n for w, n in words.items()})
                for word, n in words.items():
                    for size in range(1, max_gram + 1):
                        for gram in grams(word, size):
                            items[size, gram] += n
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(items), pa.string()), "size": pa.array([k[0] for k in items], pa.int32()),
                    "item": pa.array([k[1] for k in items], pa.string()), "n": pa.array(items.values(), pa.int64()),
                })

    counts = sample.mapInArrow(count, "lang string, size int, item string, n long").groupBy("lang", "size", "item").agg(F.sum("n").alias("n"))
    most = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "item")
    top = counts.withColumn("place", F.row_number().over(most)).where(F.col("place") <= vocabulary).drop("place").toPandas()
    languages = sorted(top["lang"].unique())
    tables: list[dict[str, np.ndarray]] = []
    for size in range(max_gram + 1):
        rows = top[top["size"] == size].pivot_table(index="item", columns="lang", values="n", fill_value=0).reindex(columns=languages, fill_value=0)
        smooth = rows.to_numpy(float) + 0.5
        tables.append(dict(zip(rows.index, np.log(smooth / smooth.sum(axis=0)).astype(np.float32), strict=True)) if len(rows) else {})
    return languages, tables[0], tables[1:]


def language_of(text: Column, model: tuple) -> Column:
    """Struct of ``lang`` and ``score`` (the language's share of the likelihood, 0 to 1) for a text.

    Null texts and texts without a letter get ``und`` and score 0, as do all texts if no language
    was learned.
    """
    built: list[LanguageModel] = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(LanguageModel(*shared.value))
        found = [built[0].predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    shared = SparkSession.active().sparkContext.broadcast(model)
    return predict(F.coalesce(text.cast("binary"), F.lit(b"")))
