"""The text operators on small invented documents with odd rows, against plain-Python versions."""

import hashlib
import math
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from wharf.llm import exact, language_model, licenses, lines, packing, quality, repeats, sentence_pieces, simhash
from wharf.llm.components import connected_components, merge_labels
from wharf.llm.suffix_array import permuted_common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lines string, repeats int, text_key string, keep_id int"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly vex a jumbo box of quartz near the old mill pond"


def rows():
    """Made-up texts: copies, shared lines and passages, one very long text, NULLs and a repeated row."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdeé "), rng.integers(1, 7)))
    texts = {i: " ".join(word() for _ in range(60)) for i in range(20)}
    texts |= {20: texts[3], 21: texts[3], 22: texts[5] + " tail", 23: "a" * 400, 24: "", 25: None, 26: "short",
              27: f"Shared line of text\n{PASSAGE}\nshared LINE of text \nx", 28: f"intro {PASSAGE} outro\n\tShared line of text",
              29: PASSAGE, 30: " ".join(word() for _ in range(30_000)), 31: "日本語 text\r\nwith\x0bblanks here", 32: "\n\n"}
    return [(i, t, None, None, "x", 1) for i, t in texts.items()] + [(20, texts[20], None, None, "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in rows()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = {
    "exact": lambda d: exact.exact_duplicates(d),
    "lines": lambda d: lines.drop_repeated_lines(d),
    "simhash": lambda d: simhash.simhash_groups(d),
    "repeats": lambda d: repeats.remove_repeats(d),
    "packing": lambda d: packing.packed_documents(d),
    "model": lambda d: language_model.text_scores(d),
    "pieces": lambda d: sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(d)),
    "quality": lambda d: quality.quality_scores(d, d.sparkSession.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)],
                                                                                 "doc_id long, quality int")),
    "licenses": lambda d: licenses.license_matches(d, licenses.known_licenses(d.sparkSession)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_null_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, None, None, None, None, None), (None, "one two", None, None, None, None), (5, None, None, None, None, None),
           (5, None, None, None, None, None), (5, "another text", None, None, None, None)]
    assert OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).count() == (0 if name == "licenses" else 5)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, texts, keep, best):
    found = exact.exact_duplicates(docs, keep=keep).collect()
    assert len(found) == len(rows())
    sizes = Counter(r[1] or "" for r in rows())
    for r in found:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (best(same), sizes[texts[r.doc_id]], r.doc_id == best(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()


def test_repeated_lines(docs, texts):
    first = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            first.setdefault(line_key(line), i)
    for i, r in by_id(lines.drop_repeated_lines(docs)).items():
        kept = [x for x in texts[i].split("\n") if len(line_key(x)) < 10 or first[line_key(x)] == i]
        assert r["text"] == "\n".join(kept)
        assert tuple(r["lines"]) == (texts[i].count("\n") + 1, texts[i].count("\n") + 1 - len(kept))


def test_one_line_in_most_documents_is_settled_across_partitions(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('the same long line', '\n', id) as text").repartition(8)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = lines.drop_repeated_lines(docs).where("lines.n_dropped = 0").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [r.doc_id for r in kept] == [0]


def test_repeated_passages(docs, texts):
    seen = set()
    found = by_id(repeats.remove_repeats(docs))
    assert sum(r["repeats"]["n_removed"] for r in found.values()) > 1000
    for i in sorted(texts):
        raw = texts[i].encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        r = found[i]["repeats"]
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), gone.sum(), runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_passage_group_split_over_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_ROWS", 4)
    rng = np.random.default_rng(5)
    noise = lambda: "".join(rng.choice(list("abcdefgh"), 120))
    texts = [f"{noise()}{PASSAGE}{noise()}" for _ in range(60)]
    found = by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0]["repeats"]["n_removed"] == 0
    assert all(len(PASSAGE) <= found[i]["repeats"]["n_removed"] < len(PASSAGE) + 8 for i in range(1, 60))


def test_suffix_array_on_random_texts():
    rng = np.random.default_rng(0)
    for _ in range(400):
        text = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 60)).astype(np.uint8) * 50
        raw = text.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(text).tolist() == order
        shared = permuted_common_prefixes(text, np.array(order), 10)
        for a, b in zip(order, order[1:]):
            assert shared[b] == min(10, len(os.path.commonprefix([raw[a:], raw[b:]])))


def test_fingerprints_and_groups(docs, texts):
    def plain(text):
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
    found = by_id(simhash.simhash_groups(docs))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {i: (prints[i], group[i]) for i in texts}


def test_anchors_meet_for_all_near_fingerprints():
    rng = np.random.default_rng(1)
    a = rng.integers(-2**63, 2**63, 3000)
    b = a.copy()
    for row in range(len(b)):
        for bit in rng.choice(64, row % 6, replace=False):
            b[row] ^= np.int64(np.uint64(1) << np.uint64(bit))
    own, visited = simhash.anchor_sets(a, 5)[0], simhash.anchor_sets(b, 5)[1]
    assert all(set(o) & set(v) for o, v in zip(own.tolist(), visited.tolist()))


def test_components(spark):
    rng = np.random.default_rng(2)
    links = rng.integers(0, 300, (220, 2))
    chain = np.column_stack([np.arange(400, 480), np.arange(401, 481)])
    links = np.concatenate([links, chain])
    labels = np.arange(500)
    merge_labels(labels, links[:, 0], links[:, 1])
    found = connected_components(spark.createDataFrame(links.tolist(), "a long, b long")).collect()
    linked = {int(x) for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {i: labels[i] for i in linked}


def test_packing_fills_sequences_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = packing.packed_documents(docs).toPandas()
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        parts = found[found.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert parts["start"].tolist() == list(range(0, len(ids), 2048))
        assert parts["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[a:a + 2048], "<u4").tobytes())
                                               for a in range(0, len(ids), 2048)]
    found = found.sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id")["length"].cumsum()
    assert (ends - found["length"] == found["offset"]).all() and ends.max() <= 2048
    assert found["sequence_id"].nunique() <= math.ceil(found["length"].sum() / 2048) + 1


def test_plan_places_every_document_once():
    rng = np.random.default_rng(4)
    counts = {int(k): int(rng.integers(1, 500)) for k in rng.choice(np.arange(1, 101), 60, replace=False)}
    fill = Counter()
    for length, rank, n, first, offset in packing.match_sizes(counts, 100):
        counts[length] -= n
        for s in range(first, first + n):
            assert fill[s] == offset
            fill[s] += length
    assert not any(counts.values()) and max(fill.values()) <= 100


def test_pieces_equal_the_model_s_own(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs)))
    for i, text in texts.items():
        assert found[i].ids == model.encode(text) and found[i].text == text


def test_scores_follow_the_corpus(docs, texts):
    words = lambda t: t.encode().lower().split() + [b""]
    counts = Counter(w for r in rows() if zlib.crc32(str(r[0]).encode()) % 7 != 2 for w in words(r[1] or ""))
    total = sum(counts.values())
    for i, r in by_id(language_model.text_scores(docs, known_words=50, own_words=20)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(texts[i]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words(texts[i])), sum(counts[w] > 0 for w in words(texts[i])), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_neural_probabilities_add_up_and_learn():
    counts = np.array([[0, 90, 10], [80, 0, 20], [50, 50, 0]])
    table = 10 ** language_model.train_log_bilinear(counts)
    assert np.allclose(table.sum(axis=1), 1)
    assert np.allclose(table, counts / counts.sum(axis=1, keepdims=True), atol=0.1)


def test_licenses(spark):
    mit = open(os.path.join(licenses.TEXTS, "MIT.txt"), encoding="utf-8").read()
    docs = spark.createDataFrame([
        (1, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + mit.upper().replace("SUBLICENSE", "sub-license")),
        (2, "Some prose.\n  licensed under the Apache Licence, version 2.0\nMore."), (3, "Not licensed under anything."),
        (4, "(c) 1999 Nobody"), (5, None)], "doc_id long, text string")
    found = {tuple(r) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()}
    assert found == {(1, "text", 0, "MIT"), (2, "line", 1, "Apache-2.0")}


def test_licenses_between_other_text(spark):
    mit, zlib_text = (open(os.path.join(licenses.TEXTS, f"{n}.txt"), encoding="utf-8").read() for n in ("MIT", "Zlib"))
    commented = "\n".join(f" * {line}" for line in mit.splitlines())
    docs = spark.createDataFrame([
        (1, f"A readme.\n\n{mit}\n\nMore prose."), (2, f"/*\n{commented}\n */\nint x;\n\n{zlib_text}\n{mit}"),
        (3, mit[:-40])], "doc_id long, text string")
    found = {tuple(r) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()}
    after = len(mit.splitlines()) + 4
    assert found == {(1, "passage", 2, "MIT"), (2, "passage", 1, "MIT"), (2, "passage", after, "Zlib"),
                     (2, "passage", after + zlib_text.count("\n") + 1, "MIT")}


@pytest.mark.parametrize("width", [68, 72, 76, 79])
def test_known_licenses_in_usual_wrapping(spark, width):
    known = licenses.known_licenses(spark).collect()
    wrap = lambda text: "\n\n".join(textwrap.fill(p, width) if "opyright (" not in p else p for p in text.split("\n\n"))
    docs = spark.createDataFrame([(i, f"Copyright 2020 Someone\n\n{wrap(r.text)}") for i, r in enumerate(known)], "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()
             if r.unit == "text"}
    assert found >= {(i, r.license_id) for i, r in enumerate(known)}


@pytest.mark.parametrize("before,license_id", [
    ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n"
     "# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n#\n"
     "# Unless required by applicable law or agreed to in writing, software\n# distributed under the License is distributed on an \"AS IS\" BASIS,\n"
     "# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n"
     "# See the License for the specific language governing permissions and\n# limitations under the License.", "Apache-2.0"),
    ("# This file is free software: you can redistribute it and/or modify it under\n# the terms of the GNU General Public License as published by the\n"
     "# Free Software Foundation, either version 3 of the License, or (at your\n# option) any later version.", "GPL-3.0-or-later")])
def test_file_headers(spark, before, license_id):
    docs = spark.createDataFrame([(1, f"#!/bin/sh\n{before}\nexit 0\n")], "doc_id long, text string")
    found = [tuple(r) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()]
    assert found == [(1, "passage", 1, license_id)]


def test_licenses_match_plain_search(spark, monkeypatch):
    """Passages that begin within a line, touch, nest or come twice, and a catalogue looked up in slices."""
    rng = random.Random(5)
    words = ["any", "copy", "of", "this", "file", "may", "be", "used", "by", "you", "freely"]
    texts = ["\n".join(" ".join(rng.choices(words, k=6)) for _ in range(3)) for _ in range(8)]
    texts.append(f"{texts[0]}\nand always\n{texts[1]}")
    letters = lambda text: "".join(c for c in text if c.isalnum())
    docs = []
    for i in range(60):
        parts = [rng.choice(texts).replace("\n", rng.choice([" ", "\n", "\n# "])) if rng.random() < 0.6 else rng.choice(words)
                 for _ in range(rng.randint(0, 6))]
        docs.append((i, rng.choice([" ", "\n"]).join(parts)))
    expected = []
    for i, text in docs:
        whole, starts = letters(text), []
        for k, known in enumerate(map(letters, texts)):
            starts += [(p, p + len(known), str(k)) for p in range(len(whole)) if whole.startswith(known, p)]
        expected += [(i, k) for a, b, k in starts if not any(c <= a and b <= d and (a, b) != (c, d) for c, d, _ in starts)]
    known = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "license_id string, text string")
    monkeypatch.setattr(licenses, "KNOWN_AT_ONCE", 4)
    found = licenses.license_matches(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == sorted(expected)
