"""Log probability of texts under a smoothed n-gram model of the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.llm import parts
from vulnsheet.llm.words import mix, word_hashes

END = np.uint64(0x6A09E667F3BCC909)  # stands for the end of a text, which is also what comes before its first word
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends of the texts in order, and where each text's tokens start."""
    words, first = word_hashes(texts, lower=True)
    return np.insert(words, first[1:], END), first[:-1] + np.arange(len(first) - 1)


def counted(items: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct items in order, the sum of their weights, and each item's place among them."""
    distinct, place = np.unique(items, return_inverse=True)
    return distinct, np.bincount(place, weights, len(distinct)).astype(np.uint64), place


class BackoffAutomaton:
    """A weighted automaton with a state for every word that may come before another.

    Known pairs are arcs with the weight log P(word | state). For any other word the state's failure
    arc leads to the root, at the cost of its own weight, and the root has an arc for every word. With
    Dirichlet smoothing, P(word | state) = (pairs + strength * P(word)) / (state + strength), so all
    weights of a state add up to one.
    """

    def __init__(self, word_counts: np.ndarray, pair_counts: np.ndarray, pair_state: np.ndarray, pair_word: np.ndarray, total: int, distinct: int, strength: float):
        chance = (word_counts + 0.5) / (total + 0.5 * (distinct + 1))
        self.root = np.log10(chance)
        self.failure = np.log10(strength / (word_counts + strength))
        known = pair_counts > 0
        self.arcs = np.full(len(pair_counts), np.nan)
        self.arcs[known] = np.log10((pair_counts[known] + strength * chance[pair_word[known]]) / (word_counts[pair_state[known]] + strength))

    def traverse(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Weight of each step of one pass from left to right. The state after a word is the word's
        own, so the steps of a whole batch are looked up at once."""
        states = np.append(words[-1:], words[:-1])
        arcs = self.arcs[pairs]
        return np.where(np.isnan(arcs), self.failure[states] + self.root[words], arcs)


def vocabulary(docs: DataFrame, n_buckets: int) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(tokens_of(batch["text"])[0], return_counts=True)
            yield from parts.blocks(0, n_buckets, words, n.astype(np.uint64)).to_batches()

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _, n, first = parts.combined(table, np.uint64)
        return pa.table({"tokens": [int(n.sum())], "words": [int((first == np.arange(len(first))).sum())]})

    sent = docs.select("text").mapInArrow(send, parts.BLOCKS)
    found = sent.groupBy("bucket").applyInArrow(combine, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return found[0] or 0, found[1] or 0


def score_texts(docs: DataFrame, strength: float = 500.0, part_bytes: int = parts.PART_BYTES) -> DataFrame:
    """Log10 probability of every text under a bigram model learned from the texts not held out.

    Tokens are plain words, A-Z in lower case, and one end per text. Counts cover the whole corpus:
    parts of it exchange the counts of their words and pairs (see ``parts``), and each part then
    builds the automaton of its own words and passes over its texts once.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out``; other columns are ignored. A null or empty
    text is a single end. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words alone, add 0.5) and
    ``score``.
    """
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    n_parts, n_buckets = parts.sizes(docs, part_bytes)
    total, distinct = vocabulary(docs.where("not held_out"), n_buckets)

    def counts_of(table: pa.Table) -> tuple:
        words, starts = tokens_of(table["text"])
        before = np.append(words[-1:], words[:-1])
        pairs = mix(before * np.uint64(3) + words)
        learns = np.repeat(~np.asarray(table["held_out"]), np.diff(np.append(starts, len(words))))
        return starts, counted(words, learns), counted(pairs, learns)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        _, (words, n_words, _), (pairs, n_pairs, _) = counts_of(table)
        items = np.concatenate([words, pairs])
        order = np.argsort(items)
        return parts.blocks(key[0].as_py(), n_buckets, items[order], np.concatenate([n_words, n_pairs])[order])

    def combine(table: pa.Table) -> pa.Table:
        items, owner, n, first = parts.combined(table, np.uint64)
        everywhere = np.bincount(first, n, len(n)).astype(np.uint64)[first]
        news = everywhere != n
        return parts.replies(owner[news], items[news], everywhere[news])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        starts, (words, n_words, word_at), (pairs, n_pairs, pair_at) = counts_of(table)
        items, everywhere = parts.received(answers, np.uint64)
        for known, n in ((words, n_words), (pairs, n_pairs)):
            mine = parts.contains(known, items)
            n[np.searchsorted(known, items[mine])] = everywhere[mine]
        state = np.empty(len(pairs), np.int64)
        word = np.empty(len(pairs), np.int64)
        state[pair_at], word[pair_at] = np.append(word_at[-1:], word_at[:-1]), word_at
        automaton = BackoffAutomaton(n_words.astype(float), n_pairs.astype(float), state, word, total, distinct, strength)
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(np.append(starts, len(word_at))),
            "n_known": add((n_words > 0)[word_at].astype(np.int64)), "base_score": add(automaton.root[word_at]), "score": add(automaton.traverse(word_at, pair_at)),
        })

    scored = parts.exchange(parts.hashed_parts(docs, n_parts), send, combine, finish, SCORES)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
