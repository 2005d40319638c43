"""Source divergence audit: how far the word use of each source is from the other sources of its language."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.tables import Stored

SCALE = 1_000_000_000  # shares of a vocabulary are whole numbers of this size
# Letters in lower case and all bytes of non-ASCII characters stay, everything else parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
CELLS = 4_000_000  # counts that one block of the vocabulary holds, over all sources


def term_counts(docs: DataFrame, limit: int = 300_000) -> DataFrame:
    """``lang, source, term, n, n_docs``: parts of the counts, to be added up; a NULL term for every group that occurs.

    A task adds up what it reads and sends that on when it holds ``limit`` terms.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                total, in_docs = groups.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TERM_BYTES).split()
                held -= len(total)
                total.update(terms)
                in_docs.update(set(terms))
                held += len(total)
                if held > limit:
                    yield from sent(groups)
                    groups, held = {}, 0
        yield from sent(groups)

    def sent(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, in_docs) in groups.items():
            terms = [None, *total]
            yield pa.record_batch([
                pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *total.values()], pa.int64()), pa.array([0, *map(in_docs.__getitem__, total)], pa.int64())],
                ["lang", "source", "term", "n", "n_docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences, exact however large the counts are."""
    part = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", part, (total + terms).cast("decimal(19,0)"))


def run_lengths(column: np.ndarray, total: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal counts start, and the share of each run's terms."""
    starts = np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])
    counts, at = np.unique(column[starts], return_inverse=True)
    shares = [1 + SCALE * (n + 1) // (total + n_terms) for n in counts.tolist()]
    return starts, np.array(shares, np.int64)[at]


def block_divergence(patterns: pa.Table, facts: pa.Table) -> pa.Table:
    """What one block of a language's vocabulary adds to the divergence of each pair of sources.

    ``patterns`` holds counts by source with the number of terms that share
    them.  Ordered so that equal counts lie together, each source is a column
    of few runs.  A pair is compared once per stretch between the run borders of
    either, times the terms in it.

    Sums stay below (SCALE + n_terms) squared, so they fit for two billion terms.
    """
    lang, n_terms, groups = (facts[name][0].as_py() for name in ("lang", "n_terms", "groups"))
    sources = [g["source"] for g in groups]
    found: list[tuple[str, str, str, int]] = []
    if patterns.num_rows:
        held = patterns["held"].combine_chunks()
        entries = held.flatten()
        counts = np.zeros((len(sources), len(held)), np.int64)
        at = pc.index_in(entries.field("source"), pa.array(sources)).to_numpy()
        counts[at, np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())] = entries.field("n").to_numpy()
        order = np.lexsort(counts[np.argsort(-(counts > 0).sum(axis=1), kind="stable")])
        ends = np.concatenate([[0], np.cumsum(patterns["n"].to_numpy()[order])])
        runs = [run_lengths(column[order], group["n"], n_terms) for column, group in zip(counts, groups)]
        for (a, (a_starts, a_shares)), (b, (b_starts, b_shares)) in itertools.combinations(zip(sources, runs), 2):
            starts = np.union1d(a_starts, b_starts)
            p = a_shares[np.searchsorted(a_starts, starts, "right") - 1]
            q = b_shares[np.searchsorted(b_starts, starts, "right") - 1]
            length = np.diff(ends[np.append(starts, len(held))])
            square = (p - q) ** 2
            found += [(lang, a, b, int((square // q * length).sum())), (lang, b, a, int((square // p * length).sum()))]
    else:
        found = [(lang, a, b, 0) for a, b in itertools.permutations(sources, 2)]
    columns = list(zip(*found)) or [()] * 4
    return pa.table({"lang": pa.array(columns[0], pa.string()), "source": pa.array(columns[1], pa.string()),
                     "item": pa.array(columns[2], pa.string()), "value": pa.array(columns[3], pa.int64())})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    Part ``pair`` gives the divergence from every other source, over all terms that
    at least ``min_docs`` documents of the language hold.  Part ``term`` gives the
    ``top`` terms that the source uses more than its language does.  Ranks go by
    value, then by item.  NULL text, language or source counts as empty; a row
    delivered twice counts twice.

    The sources of one language fit into a row, as the result has a row for each
    pair of them.  Vocabularies are cut into blocks of bounded size.
    """
    text = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
            for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    counts = term_counts(docs.select(*text).withColumn("text", F.col("text").cast("binary")))
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    # The NULL term stays: it lists the sources of a language.
    terms = Stored(counts.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held"), F.sum("n").alias("n"),
        F.sum("n_docs").alias("n_docs")).where(F.col("term").isNull() | (F.col("n_docs") >= min_docs)).drop("n_docs"), "terms").df
    used = terms.select("lang", "term", F.explode("held").alias("by"), F.col("n").alias("lang_n")).select(
        "lang", "term", "by.source", "by.n", "lang_n")
    groups = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    facts = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"),
                                       F.sum("n").alias("lang_total")).join(
        terms.groupBy("lang").agg(F.count("term").alias("n_terms")), "lang")
    facts = Stored(facts, "languages").df

    last_block = F.expr(f"n_terms * size(groups) div {CELLS}")
    patterns = terms.where("term is not null").groupBy("lang", "held").agg(F.count("*").alias("n")).join(
        facts.select("lang", last_block.alias("last_block")), "lang")
    patterns = patterns.withColumn("block", F.pmod(F.xxhash64("held"), F.col("last_block") + 1)).drop("last_block")
    blocks = facts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    pairs = (patterns.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block"))
             .applyInArrow(block_divergence, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    totals = facts.select("lang", "n_terms", "lang_total", F.explode("groups").alias("group")).select(
        "lang", "n_terms", "lang_total", "group.source", F.col("group.n").alias("total"))
    shares = used.where("n > 0").join(totals, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q"))
    typical = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
              for part, found in (("pair", pairs), ("term", typical))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
