"""Fill-in-the-middle: texts rearranged so that a model learns to write a middle between its surroundings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.llm.tables import batch_maker, documents_with_key

SENTINELS = ("<P>", "<S>", "<M>")  # open the prefix, the suffix and the middle
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
DOCUMENT = ["doc_id", "text_key"]
FACTS = "n long, form string, prefix_chars long, middle_chars long"


def _schema(doc_id: StructType, *columns: str) -> StructType:
    """The type of ``doc_id`` followed by further columns."""
    return StructType([*doc_id, *StructType.fromDDL(", ".join(columns))])


def unit_ends(raw: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 bytes end: each word with the ASCII blanks before it, and blanks at the end."""
    blank = BLANK[raw]
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(raw)) if len(raw) and blank[-1] else ends


def characters(raw: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(((raw & 0xC0) != 0x80).sum())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 50, suffix_first: int = 80,
                   seed: int = 42, sentinels: tuple[str, str, str] = SENTINELS, piece_units: int = 2048) -> DataFrame:
    """Each document's training text as pieces of at most ``piece_units`` units, in order within partitions.

    ``piece`` holds UTF-8 bytes; joined by ``position`` they are the training text.
    ``rate`` percent of the texts are cut at two places into prefix, middle and
    suffix; of these ``suffix_first`` percent read suffix, prefix, middle (``form``
    ``spm``) and the others prefix, suffix, middle (``psm``), each part behind its
    sentinel.  All other texts stay as they are (``plain``), as do empty ones and
    those that hold a sentinel already.  The choice depends on ``seed`` and the id
    alone; a NULL id counts as empty text.  ``n`` counts units, ``prefix_chars`` and
    ``middle_chars`` code points (NULL if plain).  NULL text is empty and has one
    empty piece.  A row delivered twice repeats its pieces.
    """
    prefix, suffix, middle = (s.encode() for s in sentinels)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            *ids, texts, draws = (batch.column(name).to_pylist() for name in (*DOCUMENT, "text", "draws"))
            for doc_id, text_key, text, (one, two, chosen, order) in zip(*ids, texts, draws):
                raw = np.frombuffer(text, np.uint8)
                ends = np.concatenate([[0], unit_ends(raw)])
                n = len(ends) - 1
                a, b = sorted((one % (n + 1), two % (n + 1)))
                if not n or chosen % 100 >= rate or any(s in text for s in (prefix, suffix, middle)):
                    facts, parts = (n, "plain", None, None), [(b"", 0, n)]
                else:
                    spm = order % 100 < suffix_first
                    facts = (n, "spm" if spm else "psm", characters(raw[:ends[a]]), characters(raw[ends[a]:ends[b]]))
                    parts = [(prefix, 0, a), (suffix, b, n)]
                    parts = [*(parts[::-1] if spm else parts), (middle, a, b)]
                position = 0
                for opening, start, stop in parts:
                    for at in range(start, max(stop, start + 1), piece_units):
                        piece = text[ends[at]:ends[min(at + piece_units, stop)]]
                        rows.append((doc_id, text_key, position, opening + piece, *facts))
                        position, opening = position + 1, b""
            yield as_batch(rows)

    keyed = documents_with_key(docs, id_col, text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    texts = keyed.select(*DOCUMENT, F.col("text").cast("binary").alias("text"), draws.alias("draws"))
    schema = _schema(keyed.select("doc_id").schema, "text_key long, position int, piece binary", FACTS)
    as_batch = batch_maker(schema)
    pieces = texts.mapInArrow(cut, schema)
    return pieces.repartition(*DOCUMENT).sortWithinPartitions(*DOCUMENT, "position")


def check_restoration(pieces: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``.

    Pieces stream through each task in the order of the training text and feed
    its digest one by one, so no text is ever held whole.  On the way their
    sentinels tell the part they belong to; sorted by part, within the same
    partitions, they stream once more as the restored text.
    """
    place = {sentinels[0].encode(): 0, sentinels[2].encode(): 1, sentinels[1].encode(): 2}
    doc_id = pieces.select("doc_id").schema
    parts_schema = _schema(doc_id, "text_key long, part int, position int, piece binary", FACTS, "output_sha256 string, copies long")
    checked_schema = _schema(doc_id, FACTS, "output_sha256 string, restored_sha256 string")
    parts_batch, checked_batch = batch_maker(parts_schema), batch_maker(checked_schema)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document, facts, output, copies, seen, part = None, (), None, 0, -1, 0

        def closing() -> tuple:
            return (*document, 3, 0, b"", *facts, output.hexdigest(), copies)

        for batch in batches:
            rows = []
            for doc_id, text_key, position, piece, *more in zip(*(c.to_pylist() for c in batch.columns)):
                if (doc_id, text_key) != document:
                    if document:
                        rows.append(closing())
                    document, facts, output, copies, seen, part = (doc_id, text_key), more, hashlib.sha256(), 0, -1, 0
                if position == 0:
                    copies += 1
                if position == seen:
                    continue  # the same piece of a repeated row
                seen = position
                output.update(piece)
                if more[1] != "plain":
                    for sentinel, at in place.items():
                        if piece.startswith(sentinel):
                            part, piece = at, piece[len(sentinel):]
                            break
                rows.append((doc_id, text_key, part, position, piece, None, None, None, None, None, None))
            yield parts_batch(rows)
        if document:
            yield parts_batch([closing()])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = hashlib.sha256()
        for batch in batches:
            rows = []
            for doc_id, _, part, _, piece, *facts, copies in zip(*(c.to_pylist() for c in batch.columns)):
                text.update(piece)
                if part == 3:
                    rows += [(doc_id, *facts, text.hexdigest())] * copies
                    text = hashlib.sha256()
            yield checked_batch(rows)

    parts = pieces.mapInArrow(assemble, parts_schema)
    return parts.sortWithinPartitions(*DOCUMENT, "part", "position").mapInArrow(restore, checked_schema)
