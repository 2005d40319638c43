"""Text scores from a log-bilinear neural language model over the whole corpus."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import Stored

END = b""  # the token that closes every text; no word is empty
COUNTS = "word binary, n long"


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII blanks, A-Z lower-cased, and the end token."""
    return (text or "").encode().lower().split() + [END]


def word_class(word: bytes, own: int, classes: int) -> int:
    """The class of a word without a class of its own: by its last two bytes."""
    return own + zlib.crc32(word[-2:]) % (classes - own)


def learn_pairs(pairs: np.ndarray, counts: np.ndarray, size: int, width: int = 24, noise: int = 8, steps: int = 400,
                rate: float = 0.05, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Two arrays of a row per class: before[a] @ after[b] is the log10 probability that b follows a.

    ``pairs`` holds the class pairs that occur, as a * size + b in ascending order
    and each once, ``counts`` how often they do.  A class has a context vector and
    a target vector; a pair's score is their product plus the target's bias.
    Noise-contrastive estimation tells observed pairs from ``noise`` times as many
    drawn from the classes' own frequencies.  As the counts cover the whole corpus,
    each step takes the expectation over all data and all noise at once instead of
    a sample.  It goes through the contexts block by block, so that memory holds
    the pairs that occur and never a table of all possible ones.
    """
    rng = np.random.default_rng(seed)
    context, target = rng.normal(0, 0.1, (2, size, width))
    total = max(counts.sum(), 1)
    unigram = (np.bincount(pairs % size, counts, size) + 1) / (counts.sum() + size)
    bias = np.log(unigram)
    data, from_each = counts / total * size, np.bincount(pairs // size, counts, size)
    rows = max(1, (1 << 18) // size)
    blocks = [(slice(low, low + rows), slice(*np.searchsorted(pairs, [low * size, (low + rows) * size])))
              for low in range(0, size, rows)]
    parameters = [context, target, bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        grads = [np.zeros_like(p) for p in parameters]
        expected = np.log(noise * unigram)
        for own, seen in blocks:
            true = context[own] @ target.T
            true += bias
            true -= expected
            np.clip(true, -30, 30, out=true)
            np.exp(np.negative(true, out=true), out=true)
            true += 1
            np.reciprocal(true, out=true)
            at = pairs[seen] - own.start * size
            observed = data[seen] * (1 - true.ravel()[at])
            slope = np.outer(from_each[own], unigram)
            slope *= noise
            slope /= -total
            slope *= size
            slope *= true
            slope.ravel()[at] += observed
            grads[0][own] = slope @ target
            grads[1] += slope.T @ context[own]
            grads[2] += slope.sum(0)
        for p, grad, m, v in zip(parameters, grads, first, second):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad ** 2 - v)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    one, norm = np.ones((size, 1)), np.empty((size, 1))
    for own, _ in blocks:
        score = context[own] @ target.T + bias
        most = score.max(axis=1, keepdims=True)
        norm[own] = most + np.log(np.exp(score - most).sum(axis=1, keepdims=True))
    return np.hstack([context, -norm, one]) / np.log(10), np.hstack([target, one, bias[:, None]])


def train_log_bilinear(counts: np.ndarray, **options) -> np.ndarray:
    """For few classes: the table [context, next] of log10 probabilities, from the table of their counts."""
    pairs = np.flatnonzero(counts)
    before, after = learn_pairs(pairs, counts.ravel()[pairs], len(counts), **options)
    return before @ after.T


def path_score(before: np.ndarray, after: np.ndarray, classes: np.ndarray, most: int = 1 << 14) -> float:
    """The sum of before[a] @ after[b] over neighbours in ``classes``, ``most`` of them at a time."""
    return sum(float(np.vdot(before[classes[at:at + most][:len(classes) - 1 - at]], after[classes[at + 1:at + 1 + most]]))
               for at in range(0, len(classes) - 1, most))


class Classes(dict):
    """Class of every word met so far; ``own`` words have one each."""

    def __init__(self, own: list[bytes], classes: int, limit: int = 500_000):
        super().__init__(zip(own, range(len(own))))
        self.own, self.classes, self.limit = own, classes, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(zip(self.own, range(len(self.own))))
        self[word] = found = word_class(word, len(self.own), self.classes)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(words_of(text))
            if len(counts) > 1_000_000:
                yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts.clear()
    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def in_fold(doc_id: Column, fold: tuple[int, int]) -> Column:
    """Whether crc32 of the id as text, modulo the first number, is the second; a NULL id is in no fold."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(fold[0])) == fold[1], F.lit(False))


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: tuple[int, int] = (7, 2),
                own_words: int | None = None, known_words: int = 100_000) -> DataFrame:
    """One row per row of ``docs``: how likely two models find its whole text.

    Columns: ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one unigram) and ``score``, the log10
    probability by the neural model.  Both learn from all rows outside the
    ``held_out`` fold.  NULL text is empty and holds the end token alone.  A
    NULL id is learned from and scored.

    The neural model predicts the class of the next token from the class before
    it: the ``own_words`` most frequent words are classes of their own, the others
    share classes by their last two bytes and are drawn within a class by
    add-one frequency, so probabilities add up to one over words seen and one
    unseen word per class.  Unless given, ``own_words`` is ten times the cube root
    of the vocabulary, so that the table of class pairs grows more slowly than the
    vocabulary and fits a task.  Counts of words and of class pairs come from the
    whole corpus.  The ``known_words`` most frequent words travel with the tasks;
    the counts of all others are joined in.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")) \
        .withColumn("held_out", in_fold(F.col("doc_id"), held_out))
    training = rows.where("not held_out").select("text")
    counts = Stored(training.mapInArrow(_count_words, COUNTS).groupBy("word").agg(F.sum("n").alias("n")), "words").df
    # The lowest count that at most known_words words reach; counts are gathered by sixteenths of a doubling.
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).toPandas().sort_values("level", ascending=False)
    low = levels["level"][levels["words"].cumsum() <= known_words].min()
    frequent = counts.where(level >= (int(low) if low == low else 1 << 20)).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    known = dict(zip(map(bytes, frequent["word"]), frequent["n"].tolist()))
    own_words = own_words or max(2, round(10 * float(levels["words"].sum()) ** (1 / 3)))
    classes = max(512, own_words * 32 // 25)
    own = list(dict.fromkeys([END, *list(known)[:own_words - 1]]))
    shared = classes - len(own)
    suffix = F.expr("if(length(word) > 2, substring(word, -2, 2), word)")
    totals = counts.withColumn("class", F.when(F.col("word").isin(own), -1).otherwise(F.pmod(F.crc32(suffix), F.lit(shared)))) \
        .groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    train_tokens, vocabulary = int(totals["n"].sum()), int(totals["words"].sum())
    room = np.ones(classes)  # per shared class: training tokens + distinct words + 1
    inside = totals[totals["class"] >= 0]
    room[len(own) + inside["class"].to_numpy(int)] += (inside["n"] + inside["words"]).to_numpy(float)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify, pairs = Classes(own, classes), np.zeros(classes * classes, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = classify.of([END, *words_of(text)])
                np.add.at(pairs, found[:-1] * classes + found[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    # As Arrow columns: a Python object for each pair would take many times the memory.
    found = training.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = found["pair"].to_numpy(), found["n"].to_numpy()
    del found
    order = np.argsort(pairs)
    before, after = learn_pairs(pairs[order], n[order], classes)
    after[:, -1] -= np.where(np.arange(classes) < len(own), 0, np.log10(room)) * np.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classes(own, classes)
        weight = {w: np.log10(n + 1) for w, n in known.items()}
        for batch in batches:
            neural, base, n_tokens, n_known, rest = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                found = classify.of([END, *words])
                logs = np.array(list(map(weight.get, words)), float)  # NaN for words to be joined
                met = ~np.isnan(logs)
                neural.append(path_score(before, after, found) + logs[met & (found[1:] >= len(own))].sum())
                base.append(logs[met].sum())
                n_tokens.append(len(words))
                n_known.append(int(met.sum()))
                rare = [xxhash.xxh64_intdigest(words[i], 42) for i in np.flatnonzero(~met).tolist()]
                rest.append(np.array(rare, np.uint64).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(neural, pa.float64()),
                                   pa.array(base, pa.float64()), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                                   pa.array(rest, pa.list_(pa.int64()))],
                                  ["doc_id", "held_out", "neural", "base", "n_tokens", "n_known", "rest"])

    scored = Stored(rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                                    "neural double, base double, n_tokens long, n_known long, rest array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "scores").df
    rare = counts.select(F.xxhash64("word").alias("word"), "n")
    joined = (scored.select("row", F.explode("rest").alias("word")).join(rare, "word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("n_more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1))).alias("base_score"),
        (F.col("neural") + more).alias("score"))
