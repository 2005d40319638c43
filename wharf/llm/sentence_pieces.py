"""SentencePiece encoding and decoding as a weighted finite-state transducer."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import kept_in_worker

SPACE = "▁"  # stands for a blank inside pieces
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # piece types of the model file


class OnFirstUse(dict):
    """A dict that works out a missing value from its key and keeps it."""

    def __init__(self, work_out: Callable[[str], Any]):
        self.work_out = work_out

    def __missing__(self, key: str) -> Any:
        self[key] = found = self.work_out(key)
        return found


class PieceTransducer:
    """Maps text to piece ids and back, compiled from a byte-pair SentencePiece model.

    The normaliser writes blanks as a visible sign and puts one in front.  Then
    every piece is an arc over its characters, and a character without a piece
    is an arc that emits its bytes.  An arc weighs nothing after a piece that
    the model would leave beside it, and infinitely much after one that it would
    merge differently.  Merging is local, so a path of finite weight exists, is
    the only one, and is the model's own segmentation; the shortest path to a
    position needs just the last arc of the shortest path to each position
    before it.
    """

    def __init__(self, model_file: str, max_words: int = 150_000, max_arcs: int = 500_000):
        from sentencepiece import sentencepiece_model_pb2

        with open(model_file, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only the identity normaliser that keeps all blanks is supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.heads = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else
                        bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else
                        " ⁇ ".encode() if p.type == UNKNOWN else b"" for p in model.pieces]
        # No piece spans a line break, or goes on with a blank after another character: cut there.
        whole = any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids if len(p) > 1)
        self.units = re.compile(r"(?s).+" if whole else rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.max_words, self.max_arcs = max_words, max_arcs
        self._forget()

    def _forget(self) -> None:
        """Start with empty stores; all of them fill on first use."""
        self.n_known = 0
        self.cache: dict[str, bytes] = {}
        self.written = OnFirstUse(self._write)
        self.weights = OnFirstUse(lambda arc: OnFirstUse(lambda last: self._finite(last, arc)))
        self.states = OnFirstUse(lambda state: OnFirstUse(lambda char: self._step(state + char)))

    def _write(self, arc: str) -> bytes:
        """The ids an arc emits, as little-endian 32-bit numbers."""
        self.n_known += 1
        ids = [self.ids[arc]] if arc in self.ids else [self.bytes[b] for b in arc.encode()]
        return np.array(ids, "<i4").tobytes()

    def _step(self, seen: str) -> tuple[dict, list[tuple[int, str, dict]]]:
        """The state after reading ``seen`` (a state and one character), and the arcs that end there, longest first.

        A state is the longest end of the text so far that begins a piece.  An
        arc comes with its length and its weights after other arcs.
        """
        self.n_known += 1
        ends = [seen[i:] for i in range(len(seen))]
        arcs = [(len(arc), arc, self.weights[arc]) for arc in ends if arc in self.ids or len(arc) == 1]
        return self.states[next((end for end in ends if end in self.heads), "")], arcs

    def _finite(self, last: str, arc: str) -> bool:
        """Whether ``arc`` weighs nothing after ``last`` (empty at the start): the model leaves the two as they are."""
        self.n_known += 1
        score, none = self.score.get, -np.inf
        parts, border = list(last + arc), len(last)
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            at = gains.index(best)
            if at == border - 1:
                break
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], none)
        return parts == [x for x in (last, arc) if x]

    def shortest_path(self, unit: str) -> list[str]:
        """The pieces (or single characters without a piece) on the path of finite weight."""
        state, last = self.states[""], [""]
        for end, char in enumerate(unit, 1):
            state, arcs = state[char]
            for length, arc, finite_after in arcs:
                if finite_after[last[end - length]]:
                    break
            last.append(arc)
        path, end = [], len(unit)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def encode(self, text: str) -> bytes:
        """Piece ids as little-endian 32-bit numbers."""
        if not text:
            return b""
        units = self.units.findall((self.prefix + text).replace(" ", SPACE))
        if self.n_known > self.max_arcs:
            self._forget()
        if len(self.cache) > self.max_words:
            self.cache.clear()
        for unit in set(units).difference(self.cache):
            self.cache[unit] = b"".join(map(self.written.__getitem__, self.shortest_path(unit)))
        return b"".join(map(self.cache.__getitem__, units))

    def decode(self, ids: list[int]) -> str:
        """The text behind piece ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_transducer(model_file: str) -> PieceTransducer:
    """One transducer per worker process: later tasks find what earlier ones worked out."""
    return kept_in_worker(("pieces", model_file), lambda: PieceTransducer(model_file))


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, ids`` (piece ids of the whole text) and ``n_ids``.

    NULL and empty texts have no pieces.  Blanks, line breaks and characters
    outside the vocabulary are all kept.
    """
    path = _model_path(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_transducer(path)
        for batch in batches:
            found = [pieces.encode(t or "") for t in batch.column("text").to_pylist()]
            n = np.array([len(f) // 4 for f in found], np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.record_batch([batch.column("doc_id"), ids, pa.array(n)], ["doc_id", "ids", "n_ids"])

    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids long")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` (with a column ``ids``) plus ``text``; NULL ids give NULL.

    Restores an encoded text exactly, unless it held the sign for a blank itself.
    """
    path = _model_path(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_transducer(path)
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy().tolist(), ids.values.to_numpy(zero_copy_only=False)
            # One text's ids at a time become Python numbers, not a whole batch's.
            text = [pieces.decode(values[start:end].tolist()) if known else None
                    for known, start, end in zip(ids.is_valid().to_pylist(), ends, ends[1:])]
            yield pa.record_batch([*batch.columns, pa.array(text, pa.string())], [*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, text string")
