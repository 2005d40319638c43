"""Byte-pair encoding and decoding of whole texts over a trie of their words."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.sentence_pieces import OnFirstUse
from wharf.llm.tables import kept_in_worker

# Letters and the marks after them are two words; an apostrophe may begin another one.
USUAL = re.compile(r"([a-z]+)([!-&(-/:-@\[-`{-~]*)")
MARK, MARK_WORD = "\0", "Ā"  # stands between words that are looked up together, and how it comes back


def read_tokenizer(tokenizer_file: str) -> dict:
    """The tokenizer file as a dict; only byte-pair models with word ends and without a decoder are supported."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or not spec["model"].get("end_of_word_suffix") or spec["decoder"] or spec["post_processor"]:
        raise ValueError("only byte-pair tokenizers with word ends and without a decoder are supported")
    return spec


def token_texts(spec: dict) -> dict[int, bytes]:
    """The text of each id, special tokens included."""
    return {i: token.encode() for token, i in spec["model"]["vocab"].items()} | {
        t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class WordTrie:
    """Encodes words by a depth-first walk over the trie that they form.

    For tokenizers that drop white space and mark the last token of a word.  A
    node is a beginning of words.  Its state is the last token of its encoding,
    which is all that the encodings below it need to know: a token may follow
    if no merge across the border would have come before the merges that made
    the two.  Exactly one token that ends at a node may follow the state where
    it starts, so a node costs a few look-ups and is worked out once for all
    words that begin with it.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        spec = read_tokenizer(tokenizer_file)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.raw = {i: np.array([i], "<u4").tobytes() for i in token_texts(spec)}
        self.order: dict[tuple[int, int], int] = {}  # merges by their parts
        self.parts: dict[int, tuple[int, int, int]] = {}  # what a token is made of, and by which merge
        for at, pair in enumerate(model["merges"]):
            a, b = (vocab[part] for part in pair)
            self.order[a, b] = at
            self.parts[vocab["".join(pair)]] = a, b, at
        self.closing = {token.removesuffix(end): i for token, i in vocab.items() if token.endswith(end)}
        inner = {token: i for token, i in vocab.items() if not token.endswith(end)}
        # Every beginning of a token, with the token it is itself, if any.
        self.heads = {token[:n]: None for token in [*inner, *self.closing] for n in range(1, len(token) + 1)} | inner
        # Whether merging arrives at a token at all, and for each last token whether another may follow.
        self.made = OnFirstUse(self._is_made)
        self.after = OnFirstUse(lambda last: OnFirstUse(lambda token: self.made[token] and (
            last is None or self._stay_apart(last, token))))

    def _is_made(self, token: int) -> bool:
        if token not in self.parts:
            return True
        a, b, at = self.parts[token]
        return self.made[a] and self.made[b] and self._stay_apart(a, b, at)

    def _edge(self, token: int, side: int, used: float) -> list[tuple[int, float]]:
        """A token and the parts it is made of at its left (0) or right (1) edge, each with the merge that uses it up."""
        found = [(token, used)]
        while token in self.parts:
            made_of = self.parts[token]
            token = made_of[side]
            found.append((token, made_of[2]))
        return found

    def _stay_apart(self, a: int, b: int, until: float = math.inf) -> bool:
        """Whether no merge before ``until`` joins the edges of two neighbours before those edges are used up."""
        left = self._edge(b, 0, until)
        for x, x_used in self._edge(a, 1, until):
            for y, y_used in left:
                at = self.order.get((x, y))
                if at is not None and at < x_used and at <= y_used:  # of equal merges the left one comes first
                    return False
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, in byte-level characters, as little-endian 32-bit numbers.

        In sorted order the words are the leaves of the trie from left to right;
        the lists hold the states on the path to the present one.
        """
        found, before = {}, ""
        # A node: what may follow it, where its last token starts, that token's id, and how many of its last
        # characters begin a token.
        path = [(self.after[None], 0, b"", 0)]
        head, closing, after, raw = self.heads.get, self.closing.get, self.after, self.raw
        for word in sorted(words):
            size = len(word)
            shared = min(size, len(path)) - 1
            while before[:shared] != word[:shared]:
                shared -= 1
            del path[shared + 1:]
            for at in range(shared + 1, size):
                start = at - path[-1][3] - 1
                while (token := head(word[start:at], False)) is False:
                    start += 1
                reach = at - start
                while token is None or not path[start][0][token]:
                    start += 1
                    token = head(word[start:at])
                path.append((after[token], start, raw[token], reach))
            start = size - path[-1][3] - 1
            while (token := closing(word[start:])) is None or not path[start][0][token]:
                start += 1
            ids = raw[token]
            if start:
                parts = [ids]
                while start:
                    _, start, part, _ = path[start]
                    parts.append(part)
                ids = b"".join(parts[::-1])
            found[word] = ids
            before = word
        return found

    def encode(self, stretches: list[str]) -> list[bytes]:
        """The ids of blank-free stretches of text, each of one or more words."""
        split: list[list[str]] = [[]] * len(stretches)
        other = []
        for i, text in enumerate(stretches):
            if usual := USUAL.fullmatch(text):
                split[i] = [word for word in usual.groups() if word]
            elif MARK in text:
                split[i] = self._words(text)
            else:
                other.append(i)
        words: list[str] = []
        ends = iter(other)
        for word in self._words(f" {MARK} ".join([stretches[i] for i in other] + [""])):
            if word == MARK_WORD:
                split[next(ends)], words = words, []
            else:
                words.append(word)
        ids = self.encode_words({word for words in split for word in words})
        return [ids[words[0]] if len(words) == 1 else b"".join([ids[word] for word in words]) for words in split]

    def _words(self, text: str) -> list[str]:
        """The words of a text by the tokenizer's own rules, in byte-level characters."""
        tokenizer = self.tokenizer
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]


class TextEncoder:
    """Ids of whole texts, which are cut at blanks and line breaks into stretches.

    For tokenizers that lower-case and drop white space.  ``encode_new`` gives the
    ids of stretches not seen before; they are kept for later texts, up to
    ``limit`` of them.  ``special`` holds the ids of tokens that are recognised
    wherever a text has them written out.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], special: dict[bytes, bytes], limit: int = 400_000):
        self.encode_new, self.special, self.limit = encode_new, special, limit
        self.special_parts = re.compile(b"(" + b"|".join(map(re.escape, special)) + b")")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian 32-bit numbers."""
        if len(self.known) > self.limit:
            self.known.clear()
        parts = [self.special_parts.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        new: set[bytes] = set()
        for text in parts:
            # Every other part is a special token.  A-Z is lower-cased early, unless a combining mark (U+0300
            # to U+036F) might join a small letter only.
            text[::2] = [(p if b"\xcc" in p or b"\xcd" in p else p.lower()).replace(b"\n", b" ") for p in text[::2]]
            for part in text[::2]:
                new.update(part.split(b" "))
        learned = list(new.difference(self.known))
        self.known.update(zip(learned, self.encode_new([stretch.decode() for stretch in learned])))
        known = self.known.__getitem__
        return [b"".join([self.special[part] if i % 2 else b"".join(map(known, part.split(b" ")))
                          for i, part in enumerate(text)]) for text in parts]


def special_ids(spec: dict) -> dict[bytes, bytes]:
    """The special tokens of a tokenizer file and their ids."""
    return {t["content"].encode(): np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}


def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process: later tasks find the words of earlier ones."""
    return kept_in_worker(("words", tokenizer_file), lambda: TextEncoder(
        WordTrie(tokenizer_file).encode, special_ids(read_tokenizer(tokenizer_file))))


def tokenizer_path(tokenizer_file: str | None) -> str:
    return tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def few_at_a_time(batches: Iterable, rows: int = 1024) -> Iterator:
    """Arrow batches or data frames in slices, so that a task holds the results of few texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch[at:at + rows]


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``ids`` and ``n_tokens``.

    ``ids`` holds the ids of the whole text as little-endian 32-bit numbers, the
    same that the tokenizer itself gives without added special tokens.  Special
    tokens written out in a text are recognised, as it does.  NULL and empty
    texts, and texts of white space alone, have no ids.
    """
    path = tokenizer_path(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in few_at_a_time(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            n = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), n], ["doc_id", "ids", "n_tokens"])

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text)
    return texts.mapInArrow(run, _schema(texts.select("doc_id"), "ids binary", "n_tokens long"))


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` (with a column ``ids`` as above) plus ``decoded``: its tokens, word ends included, with blanks between.

    That is what a tokenizer without a decoder of its own returns.  NULL ids give NULL.
    """
    path = tokenizer_path(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = token_texts(read_tokenizer(path)).__getitem__
        for batch in few_at_a_time(batches):
            texts = [None if ids is None else b" ".join(map(surface, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                  [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, _schema(encoded, "decoded string"))
