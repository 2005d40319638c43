"""Word tokens and fill-in-the-middle texts against the tokenizer itself and a plain version, on made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from wharf.llm import fill_middle, packing, word_tokens

SCHEMA = "doc_id long, text string, ids int, n string, piece string"


def odd_texts():
    """Made up for the test: letters that change with their neighbours, marks, blanks of all kinds, written-out special tokens."""
    rng = random.Random(1)
    pools = ["abcdefghijklmnopqrstuvwxyz  ", "aeiost ", "İIıßΣσςÅÅé é́ȩJ̌H̱ ", "0123456789٣½ ", "\t\n\r\x0b\x1c\x85 \xa0 ab", "\0\x01\x7f a!",
             "'s't're've'm'll'd' ab", ".,;:!?-_()<>|", "日本語 中文字 ", "😀👍🏽 ", "ab"]
    extra = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", " \0 ", "the ", "ANKARA ÜNİVERSİTESİ.", "<P>", "<S", "M>"]
    text = lambda: "".join(rng.choice(rng.choice(pools)) if rng.random() < 0.95 else rng.choice(extra)
                           for _ in range(rng.randrange(60)))
    texts = [text() for _ in range(4000)]
    return dict(enumerate([*texts, "", None, " ", "word " * 30_000, "x" * 100_000, "a\n\nb ", " a"]))


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "n", "p") for i, t in texts.items()], SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("run", [
    lambda d: word_tokens.decode_ids(word_tokens.encode_texts(d)),
    lambda d: fill_middle.check_restoration(fill_middle.fill_in_middle(d))])
def test_empty_table_and_null_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, None), (None, "one two"), (None, "one three"), (5, None), (5, None), (5, "another text"), (5, "another text")]
    assert run(spark.createDataFrame(odd, "doc_id long, text string")).count() == len(odd)


def test_tokens_equal_the_tokenizer_s_own(docs, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in word_tokens.decode_ids(word_tokens.encode_texts(docs)).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == own.decode(ids, skip_special_tokens=False)


def test_word_store_of_packing_gives_the_same_tokens(texts):
    path = word_tokens.tokenizer_path(None)
    store, encoder = packing.WordIds(path), word_tokens.shared_encoder(path)
    known = [t or "" for t in texts.values()]
    assert [store.encode(t) for t in known] == encoder.encode([t.encode() for t in known])


def test_word_store_of_packing_searches_only_unusual_words_for_splits():
    from tokenizers import Tokenizer

    path = word_tokens.tokenizer_path(None)
    own, store = Tokenizer.from_file(path), packing.WordIds(path)
    searched = []
    ids = store._ids
    store._ids = lambda tokenizer, text: (searched.append(text) if tokenizer is store.tokenizer else None, ids(tokenizer, text))[1]
    # Made up: letters that decompose, capitals without one small form, control characters, marks in odd places.
    odd = ["it's 5.50!? ...", "\u0958 a\u0958, x", "\u03a3\u0391\u03a3. \u03a3", "A\u0130. B", "e\u0301t\u00e9 \u0301a", "a\0b \0 c\0", "\u212b, \u2126",
           "\u1100\u1161 \uac00\u11a8", "a<|endoftext|>b <|ENDOFTEXT|>", "", " ", "\t\n a\u00a0b\x1c"]
    for text in ["Usual words, of letters alone.\nAnd Caf\u00e9s!", *odd]:
        assert np.frombuffer(store.encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
        assert bool(searched) == (text in odd)


def plain_middle(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_units", [3, 2048])
def test_middles_equal_a_plain_version_and_are_restored(docs, texts, piece_units):
    pieces = fill_middle.fill_in_middle(docs, piece_units=piece_units)
    written = {}
    for r in sorted(pieces.collect(), key=lambda r: r.position):
        written[r.doc_id] = written.get(r.doc_id, b"") + r.piece
    found = {r.doc_id: tuple(r)[1:] for r in fill_middle.check_restoration(pieces).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, text in texts.items():
        *facts, output = plain_middle(i, text or "")
        assert written[i].decode() == output
        assert found[i] == (*facts, sha(output), sha(text or ""))
    assert {f[1] for f in found.values()} == {"plain", "spm", "psm"}
