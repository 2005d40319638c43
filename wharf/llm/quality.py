"""Quality classifier: an additive model of lookup tables, one per feature and feature pair."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import Stored, documents_with_key

FEATURES = ["log_bytes", "log_words", "word_bytes", "long_words", "distinct_words", "top_word", "repeated_next",
            "repeated_pairs", "upper", "digits", "blanks", "marks", "exclaims", "non_ascii", "line_bytes",
            "distinct_lines", "stops", "entropy"]

KIND = np.zeros(256, np.int64)  # 1 upper case, 2 lower case, 3 digit, 4 blank, 5 other ASCII, 6 above ASCII
KIND[:128] = 5
KIND[[9, 10, 11, 12, 13, 32]] = 4
KIND[48:58], KIND[65:91], KIND[97:123], KIND[128:] = 3, 1, 2, 6


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES for one whole text; all zero without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(raw)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, _, digits, blanks, marks, above = np.bincount(KIND, counts, 7)[1:] / size
    share = counts[counts > 0] / size
    _, ids = np.unique(np.fromiter(map(hash, words), np.int64, n), return_inverse=True)
    seen = np.bincount(ids)
    pairs = ids[:-1] * len(seen) + ids[1:]
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = raw.split(b"\n")
    return [np.log1p(size), np.log1p(n), lengths.mean(), (lengths > 12).mean(), len(seen) / n ** 0.8, seen.max() / n,
            (ids[1:] == ids[:-1]).sum() / n, 1 - len(np.unique(pairs)) / max(1, n - 1) if n > 1 else 0.0,
            upper, digits, blanks, marks, counts[33] / n, above, np.log1p(size / len(lines)),
            len(set(lines)) / len(lines), counts[46] / n, float(-(share * np.log2(share)).sum())]


@dataclass
class AdditiveModel:
    """Sum of per-bin scores; ``cuts`` are the features' bin borders, one table per feature or pair."""

    cuts: list[np.ndarray]
    terms: list[tuple[int, ...]]
    tables: list[np.ndarray]
    base: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for term, table in zip(self.terms, self.tables):
            total += table[tuple(b[:, i] for i in term)]
        return 1 / (1 + np.exp(-total))


def _best_split(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and position of the best cut of a row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    gain = g ** 2 / (w + ridge) + (all_g - g) ** 2 / (all_w - w + ridge) - all_g ** 2 / (all_w + ridge)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Newton steps of a depth-two tree over one feature's bins (or over a pair's grid of bins)."""
    step = np.zeros_like(gradient)
    if gradient.ndim == 1:
        _, cut = _best_split(gradient, weight, ridge)
        parts = [slice(0, cut), slice(cut, None)]
        parts = [p for half in parts for p in _halves(gradient, weight, half, ridge)]
    else:
        gains = [_best_split(gradient.sum(1 - axis), weight.sum(1 - axis), ridge) for axis in (0, 1)]
        axis = int(gains[1][0] > gains[0][0])
        cut, parts = gains[axis][1], []
        for half in (slice(0, cut), slice(cut, None)):
            box = (half, slice(None)) if axis == 0 else (slice(None), half)
            _, at = _best_split(gradient[box].sum(axis), weight[box].sum(axis), ridge)
            for other in (slice(0, at), slice(at, None)):
                parts.append((half, other) if axis == 0 else (other, half))
    for part in parts:
        step[part] = gradient[part].sum() / (weight[part].sum() + ridge)
    return step


def _halves(gradient, weight, part: slice, ridge: float) -> list[slice]:
    start, stop, _ = part.indices(len(gradient))
    if stop - start < 2:
        return [part]
    _, cut = _best_split(gradient[part], weight[part], ridge)
    return [slice(start, start + cut), slice(start + cut, stop)]


def fit_additive(x: np.ndarray, y: np.ndarray, n_bins: int = 32, pair_bins: int = 8, cycles: int = 120,
                 n_pairs: int = 10, rate: float = 0.2, ridge: float = 5.0) -> AdditiveModel:
    """Cyclic boosting of shallow trees: features first, then the pairs that explain most of the rest."""
    grid = np.linspace(0, 1, n_bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(x[:, i], grid)) for i in range(x.shape[1])] if len(x) else [np.array([0.0])] * x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(cuts, [], [], float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def boost(terms: list[tuple[int, ...]], rounds: int) -> None:
        shapes = [tuple(len(cuts[i]) + 1 for i in t) for t in terms]
        flat = [np.ravel_multi_index(tuple(bins[:, i] for i in t), s) for t, s in zip(terms, shapes)]
        tables = [np.zeros(s) for s in shapes]
        for _ in range(rounds):
            for k, shape in enumerate(shapes):
                p = 1 / (1 + np.exp(-total))
                size = int(np.prod(shape))
                step = rate * _shallow_tree(np.bincount(flat[k], y - p, size).reshape(shape),
                                            np.bincount(flat[k], p * (1 - p), size).reshape(shape), ridge)
                tables[k] += step
                total[:] += step.ravel()[flat[k]]
        model.terms.extend(terms)
        model.tables.extend(tables)

    boost([(i,) for i in range(len(cuts))], cycles)
    p = 1 / (1 + np.exp(-total))
    gains = {}
    for i, j in itertools.combinations(range(len(cuts)), 2):
        a, b = (bins[:, k] * pair_bins // (len(cuts[k]) + 1) for k in (i, j))
        g = np.bincount(a * pair_bins + b, y - p, pair_bins ** 2)
        w = np.bincount(a * pair_bins + b, p * (1 - p), pair_bins ** 2)
        gains[i, j] = float((g ** 2 / (w + ridge)).sum())
    boost(sorted(gains, key=gains.get, reverse=True)[:n_pairs], cycles // 3)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", held_out: tuple[int, int] = (3, 1),
                   max_training_rows: int = 20_000) -> DataFrame:
    """One row per document: ``doc_id, held_out, score`` (0 to 1), ``predicted`` (1 from 0.5 up), ``text_key``.

    Whole texts are turned into features once; the model is fitted on the
    driver from at most ``max_training_rows`` labelled rows, those with the
    smallest hash of their id.  Rows whose ``crc32(id as text) mod held_out[0]``
    equals ``held_out[1]`` are never learned from.  Only the text gives
    features.  Empty and NULL texts have all features zero; a NULL id is
    scored and never learned from.  Without labels of both kinds every score
    is the share of ones, smoothed.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(held_out[0])) == held_out[1]
    scored = Stored(documents_with_key(docs, id_col, text_col).select(
        "doc_id", "text_key", F.coalesce(fold, F.lit(False)).alias("held_out"), features("text").alias("features")), "features").df
    known = labels.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    labelled = scored.where("not held_out").join(known.where("label in (0, 1)"), "doc_id")
    # Thin out by hash first, to a little over the bound, so that few more rows than wanted are sorted and sent.
    share = min(1.0, 1.1 * max_training_rows / max(1, labelled.count()))
    rows = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
            .orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)), "doc_id", "label", "features").limit(max_training_rows)
            .select("features", "label").toPandas())
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit_additive(x, rows["label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array(values.tolist(), float).reshape(-1, len(model.cuts))))

    return scored.select("doc_id", "held_out", score("features").alias("score"), "text_key").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_key")
