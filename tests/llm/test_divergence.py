"""The divergence audit against a plain version on made-up texts."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from wharf.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def plain_audit(rows, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= 3}
        groups = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda g: {t: 1 + 10**9 * (g[t] + 1) // (sum(g.values()) + len(kept)) for t in kept}
        p, q = {s: share(g) for s, g in groups.items()}, share(whole)
        f = lambda a, b: (a - b) ** 2 // b
        parts = {(s, "pair"): [] for s in p} | {(s, "term"): [] for s in p}
        for a, b in permutations(p, 2):
            parts[a, "pair"].append((-sum(f(p[a][t], p[b][t]) for t in kept), b.encode()))
        for s in p:
            parts[s, "term"] = [(-f(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
        for (s, part), items in parts.items():
            for rank, (value, item) in enumerate(sorted(items)[:top if part == "term" else None], 1):
                found.add((lang, s, part, item.decode(), -value, rank))
    return found


@pytest.mark.parametrize("cells", [40, divergence.CELLS])
def test_audit_equals_a_plain_version(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)  # small blocks spread the vocabulary over many
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdeéÉAÖ日"), rng.integers(1, 4))) for _ in range(150)]
    text = lambda: "".join(w + rng.choice([" ", "-", "3", "\n", "_"]) for w in rng.choice(words, rng.integers(0, 60)))
    rows = [(text(), str(rng.choice(["en", "de"])), str(rng.choice(["a", "b", "c", "ü"]))) for _ in range(150)]
    rows += [(None, "en", "a"), ("alone here", "en", None), ("", None, None), ("few words", "xx", "a"), ("12 34", "xx", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame([(1, *r, None, None) for r in rows], SCHEMA).repartition(4)
    found = divergence.source_divergence(docs, top=20).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows, top=20)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_send_full_counts_on(spark):
    docs = spark.createDataFrame([("en", "a", b"one two two"), ("en", "a", b"two three")], "lang string, source string, text binary")
    sent = divergence.term_counts(docs.coalesce(1), limit=1).groupBy("term").sum("n", "n_docs").collect()
    assert {tuple(r) for r in sent} == {(None, 0, 0), ("one", 1, 1), ("two", 3, 2), ("three", 1, 1)}


def test_shares_are_exact_for_huge_counts(spark):
    from pyspark.sql import functions as F

    n, total = 8_123_456_789_012_345, 9_007_199_254_740_993
    p = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(77))).first()[0]
    assert p == 1 + 10**9 * (n + 1) // (total + 77)
