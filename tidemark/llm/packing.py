"""Packing tokenised documents into sequences of fixed length.

Each piece goes where the squares of the numbers of open sequences per free length add up
to the least, so that no free length piles up unused.  Pieces come in order of falling
length; once the open sequences could hold all that is left, each piece goes to the
tightest gap, which closes them.  Pieces are dealt at random to groups of a bounded
size, each packed by one task, and a group leaves about one sequence partly filled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.workers import ship_file

CACHED_CHUNKS = 700_000
TEXTS_AT_ONCE = 500
MARK = "\u241e"


class ChunkEncoder:
    """Token ids of whole texts from a vocabulary that drops white space.

    Such a vocabulary encodes the parts between white space one by one, so each distinct
    part is encoded once.  Texts with characters beyond Latin letters, whose case and
    composition can depend on their neighbours, are encoded whole.
    """

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        # Without the letters whose small form is not a Latin one.
        latin = re.compile("[\0-\u024f]*")
        plain = "".join(letter for letter in map(chr, range(0xA0, 0x250)) if latin.fullmatch(letter.lower()))
        self.other = re.compile(rf"[^\t-\r -~{plain}]")
        self.points = re.compile(r"(?<=[^\W_])\.(?=\s)")
        self.commas = re.compile(r"(?<=[^\W_]),(?=\s)")
        self.chunks: dict[str, bytes] = {}
        self.mark = self._ids(MARK)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _split(self, text: str) -> list[str]:
        """The parts between white space; a point or comma that ends a word is its own part,
        as it is for the vocabulary, so that fewer parts are distinct."""
        return self.commas.sub(" ,", self.points.sub(" .", text)).split()

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks together: those of letters alone are one word each and end with
        a token that ends a word; between others stands a sign that no chunk can hold."""
        words = [chunk for chunk in chunks if chunk.isalpha()]
        ids = self._ids(" ".join(words))
        self._keep(words, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        others = [chunk for chunk in chunks if not chunk.isalpha()]
        ids = self._ids(f" {MARK} ".join([*others, ""]))
        self._keep(others, ids, np.flatnonzero(ids == self.mark[0]), len(self.mark))

    def _keep(self, chunks: list[str], ids: np.ndarray, ends: np.ndarray, between: int) -> None:
        packed = ids.tobytes()
        starts = [0, *(4 * (ends[:-1] + between)).tolist()][: len(chunks)]
        for chunk, start, end in zip(chunks, starts, (4 * ends).tolist(), strict=True):
            self.chunks[chunk] = packed[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as packed unsigned 32-bit integers."""
        split = [None if self.other.search(text) else self._split(text.lower()) for text in texts]
        new = {chunk for chunks in split for chunk in chunks or () if chunk not in self.chunks}
        if len(self.chunks) + len(new) > CACHED_CHUNKS:
            self.chunks.clear()
            new = {chunk for chunks in split for chunk in chunks or ()}
        self._learn(list(new))
        return [
            self._ids(text).tobytes() if chunks is None else b"".join(map(self.chunks.__getitem__, chunks))
            for text, chunks in zip(texts, split)
        ]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, most: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut every document's tokens, closed by ``end_id``, into pieces of ``most`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``; only documents longer than
    ``most`` have several pieces.  A null or empty text is the end token alone.
    """
    encoder = ship_file(docs.sparkSession, tokenizer_file, ChunkEncoder)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = []
                texts = [value or "" for value in part.column(1).to_pylist()]
                for name, ids in zip(part.column(0).to_pylist(), encoder.get().encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * most)):
                        own = ids[at : at + 4 * most]
                        rows.append((name, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_lengths(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For every length the number of its sequence and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    open_with = np.zeros(most + 1, dtype=np.int64)  # open sequences by free length
    holders: list[list[int]] = [[] for _ in range(most + 1)]
    free, waiting, made = 0, int(lengths.sum()), 0
    for at in order.tolist():
        size = int(lengths[at])
        gaps = open_with[size:]
        if waiting <= free:
            fitting = np.flatnonzero(gaps)
            rest = int(fitting[0]) if len(fitting) else -1
        else:
            # Change of the sum of squares when a gap becomes shorter by this piece.
            after = 2 * open_with[: most + 1 - size] + 1
            after[0] = 0  # a full sequence no longer counts
            change = np.where(gaps > 0, after - 2 * gaps + 1, np.iinfo(np.int64).max)
            rest = int(change.argmin())
            fresh = 2 * open_with[most - size] + 1 if size < most else 0
            if change[rest] > fresh:
                rest = -1
        if rest >= 0:
            gap = size + rest
            chosen = holders[gap].pop()
            open_with[gap] -= 1
            free -= size
        else:
            gap, rest, chosen = most, most - size, made
            made += 1
            free += rest
        if rest:
            holders[rest].append(chosen)
            open_with[rest] += 1
        sequence[at], offset[at] = chosen, most - gap
        waiting -= size
    return sequence, offset


def pack(pieces: DataFrame, most: int, rows_at_once: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``most``.

    ``rows_at_once`` is the usual number of pieces packed together.  Every piece is
    placed exactly once; sequences have no gaps before their last piece.
    """
    pieces = saved(pieces, "pieces")
    groups = max(1, -(-pieces.count() // rows_at_once))
    packed_as = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def place(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = pack_lengths(rows["length"].to_numpy(), most)
        number = rows.pop("_group").to_numpy().astype(np.int64)
        return rows.assign(sequence_id=(number << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return dealt.groupBy("_group").applyInPandas(place, packed_as)
