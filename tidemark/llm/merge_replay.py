"""Byte-level BPE by replaying the merges over all words of a corpus part at once.

An index leads from every mergeable pair of tokens to the places where it stands in the
distinct words.  The merges are applied in the order of their ranks; each looks only at
the places of its pair and updates the two neighbours of every place it changes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe_files import SPLIT_PATTERN, read_ranks
from tidemark.llm.workers import ship_file

KNOWN_WORDS = 250_000
CHARACTERS_AT_ONCE = 1_000_000


class MergeReplay:
    """Encodes and decodes with the ranks of a vocabulary."""

    def __init__(self, content: bytes) -> None:
        self.ranks = read_ranks(content)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.letters = np.array([self.ranks[bytes([value])] for value in range(256)], dtype=np.int32)
        self.size = max(self.tokens) + 1
        made = []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    made.append((left * self.size + right, rank))
        #: Every pair of tokens that make another one together, in ascending order.
        self.pairs, self.merged = np.array(sorted(made), dtype=np.int64).T.copy()
        #: Tokens that can at once be part of a merge that comes before their own.
        self.hasty = np.zeros(self.size, dtype=bool)
        for part in (self.pairs // self.size, self.pairs % self.size):
            self.hasty[part[self.merged < part]] = True
        self.words = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes, -1 for none."""
        pairs = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Token ids of every word as packed 32-bit integers; no word may be empty.

        Each word merges its pair of lowest rank first, the leftmost of equal ones.
        """
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        tokens = self.letters[data]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        after = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        after[ends - 1] = -1
        before[np.concatenate(([0], ends[:-1]))[: len(words)]] = -1
        #: What each place makes with the place after it.
        makes = np.full(len(data), -1, dtype=np.int64)
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Look up the pairs that start at some places and add them to the index."""
            makes[at] = made = self._merge_of(tokens[at], tokens[after[at]])
            at, made = at[made >= 0], made[made >= 0]
            if len(at):
                order = np.argsort(made, kind="stable")
                at, made = at[order], made[order]
                cuts = np.flatnonzero(np.diff(made)) + 1
                for rank, own in zip(made[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts)):
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(queue, rank)
                    places[rank].append(own)

        enter(np.flatnonzero(after >= 0))
        while queue:
            rank = heapq.heappop(queue)
            at = np.concatenate(places.pop(rank))
            at = np.sort(at[makes[at] == rank])  # others lost a part to an earlier merge
            if not len(at):
                continue
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            if self.hasty[rank]:
                # The new token may have to merge again before the word's next such pair.
                first = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            else:
                # Of pairs that overlap in a row, every other one merges.
                starts = np.concatenate(([True], after[at[:-1]] != at[1:]))
                number = np.arange(len(at))
                first = (number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0
            if not first.all():
                places[rank] = [at[~first]]
                heapq.heappush(queue, rank)
                at = at[first]
            gone = after[at]
            tokens[at] = rank
            after[at] = beyond = after[gone]
            tokens[gone] = makes[gone] = makes[at] = -1
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            enter(np.concatenate((at[beyond >= 0], left[left >= 0])))
        kept = tokens >= 0
        packed = tokens[kept].astype("<i4").tobytes()
        cuts = [0, *(4 * np.cumsum(kept)[ends - 1]).tolist()] if words else [0]
        return [packed[start:end] for start, end in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        data = [word.encode("utf-8") for word in words]
        whole = [self.ranks.get(word) for word in data]
        replayed = iter(self.replay([word for word, rank in zip(data, whole) if rank is None]))
        for word, rank in zip(words, whole):
            self.known[word] = next(replayed) if rank is None else rank.to_bytes(4, "little")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as packed 32-bit integers."""
        split = [self.words.findall(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*split)
        self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _portions(texts: list[str], most: int = CHARACTERS_AT_ONCE) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > most:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def _encoded(coder: MergeReplay, texts: list[str | None]) -> pa.ListArray:
    """Token ids of every text."""
    packed = [ids for part in _portions([text or "" for text in texts]) for ids in coder.encode(part)]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _decoded(coder: MergeReplay, ids: pa.ListArray) -> pa.Array:
    rows = (row.values for row in ids)
    return pa.array([b"" if own is None else coder.decode(own.to_numpy().tolist()) for own in rows], pa.binary())


def bpe_round_trip(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """A Column function ``text -> struct<ids: array<int>, decoded: binary>``: the token ids and
    the bytes they decode to, with one copy of the vocabulary for both."""
    coder = ship_file(spark, rank_file, MergeReplay)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = _encoded(coder.get(), batch.to_pylist())
            yield pa.StructArray.from_arrays([ids, _decoded(coder.get(), ids)], ["ids", "decoded"])

    # Computed once, wherever its parts are used.
    return both.asNondeterministic()


def bpe_coder(
    spark: SparkSession, rank_file: str
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode(text) -> array<int>`` and ``decode(ids) -> binary``.

    A null text counts as empty and gives no ids; null ids decode to no bytes.  Text that
    spells a special token is ordinary text.  An id outside the vocabulary is an error.
    """
    coder = ship_file(spark, rank_file, MergeReplay)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _encoded(coder.get(), batch.to_pylist())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decoded(coder.get(), batch)

    # Not collapsed with its uses: the ids are computed once, wherever they are used.
    return encode.asNondeterministic(), decode
