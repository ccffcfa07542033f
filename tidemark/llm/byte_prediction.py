"""Log-probability of documents by prediction by partial matching (PPM) of their bytes.

A text is coded byte by byte, its words closed by an end sign each and the text by another
one.  A byte is predicted from the longest context that training saw: the last five signs,
four, and so on down to none, whatever words they belong to.  Every sign that has followed a
context cedes half an occurrence to those that have not, and the shorter contexts share that
out among the signs that no longer one has seen.

A sign's probability thus hangs on six signs, a gram, and is worked out once however often the
gram occurs.  Texts are cut into blocks, each with its distinct grams and words.  The grams of
all blocks are dealt out by the last three signs of their contexts, so a task sees all that
follows its longer contexts; what follows the last two signs is small and shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

#: Distinct words, or bytes of text, from which a task begins a new block of documents.
BLOCK_WORDS = 500_000
BLOCK_BYTES = 32_000_000
#: Bytes of text coded at once.
PART_BYTES = 2_000_000
#: Words counted by one task, as a mean.
TASK_WORDS = 400_000
#: Signs in the longest context, and in the longest one that all tasks share.
ORDER = 5
SHORT = 2
END = 256  # the sign after a word's last byte, and what stands before a text
SIGNS = 257
#: Groups that grams are dealt out to.
LOTS = 512
#: What each known follower of a context cedes to unknown ones.
ESCAPE = 0.5

_SIGN_OF = np.arange(256)
_SIGN_OF[ord(" ")] = END


class Numbers(dict):
    """Numbers words in the order in which they are looked up first."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, text: bytes) -> np.ndarray:
        """The numbers of a coded text's words and of its end."""
        words = text.split(b" ")[:-1]
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


def coded(text: bytes | None) -> bytes:
    """A text in lower case with a space for every end sign."""
    return b" ".join([*(text or b"").lower().split(), b""]) + b" "


def grams_of(texts: Sequence[bytes]) -> np.ndarray:
    """Every sign of coded texts with its context, as one number each.

    Its digits are the signs before, the nearest one first, then the sign itself.
    """
    before = b" " * ORDER
    signs = _SIGN_OF[np.frombuffer(before.join([b"", *texts]), dtype=np.uint8)]
    grams = np.zeros(len(signs) - ORDER, dtype=np.int64)
    for back in range(1, ORDER + 1):
        grams = grams * SIGNS + signs[ORDER - back : -back]
    grams = grams * SIGNS + signs[ORDER:]
    ends = np.cumsum([len(text) + ORDER for text in texts[:-1]], dtype=np.int64)
    return np.delete(grams, (ends[:, None] - np.arange(1, ORDER + 1)).ravel())


def shortened(grams: np.ndarray, signs: int) -> np.ndarray:
    """Leave out the farthest signs of contexts."""
    return grams // SIGNS ** (signs + 1) * SIGNS + grams % SIGNS


def summed(tables: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of some tables, and the sums of their counts."""
    keys, counts = (np.concatenate([np.zeros(0, dtype=np.int64), *columns]) for columns in zip(*tables))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def packed(keys: np.ndarray) -> bytes:
    return np.diff(keys, prepend=0).tobytes()


def unpacked(keys: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(keys, dtype=np.int64))


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of sorted keys; zero for others."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Followers:
    """How often signs follow the contexts of one length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter: Followers | None) -> None:
        self.grams, self.counts = grams[counts > 0], counts[counts > 0]
        self.contexts, starts = np.unique(self.grams // SIGNS, return_index=True)
        self.totals = np.add.reduceat(self.counts, starts)
        self.kinds = np.diff(starts, append=len(self.grams))
        #: How often the followers of a context follow the next shorter one.
        self.in_shorter = np.zeros_like(self.totals)
        if shorter:
            self.in_shorter = np.add.reduceat(looked_up(shorter.grams, shorter.counts, shortened(self.grams, 1)), starts)


def followers(grams: np.ndarray, counts: np.ndarray, longest: int, known: Sequence[Followers] = ()) -> list[Followers]:
    """Followers of contexts of none to ``longest`` signs, those of the shortest ``known`` already."""
    levels = list(known)
    for size in range(len(levels), longest + 1):
        own = summed([(shortened(grams, longest - size), counts)])
        levels.append(Followers(*own, levels[-1] if levels else None))
    return levels


def log_chances(grams: np.ndarray, levels: Sequence[Followers]) -> np.ndarray:
    """Log-probability (base 10) of each gram's sign after its context."""
    chance = np.ones(len(grams))
    left = np.arange(len(grams))  # signs that no context so far has seen
    seen, seen_kinds = np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=np.int64)
    for level in reversed(levels):
        contexts = grams // SIGNS
        n = looked_up(level.grams, level.counts, grams)
        kinds = looked_up(level.contexts, level.kinds, contexts)
        total = looked_up(level.contexts, level.totals, contexts) - seen
        ceded = np.where(total > 0, ESCAPE * (kinds - seen_kinds) / np.maximum(total, 1), 1)
        chance[left] *= np.where(n > 0, (n - ESCAPE) / np.maximum(total, 1), ceded)
        new = n == 0
        seen, seen_kinds = looked_up(level.contexts, level.in_shorter, contexts)[new], kinds[new]
        left, grams = left[new], shortened(grams[new], 1)
    chance[left] /= SIGNS - seen_kinds
    return np.log10(chance)


_BLOCK_FIELDS = [
    ("block", pa.int64()),
    ("part", pa.int64()),
    ("ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),
    ("texts", pa.binary()),
    ("first", pa.int64()),
    ("words", pa.list_(pa.binary())),
    ("counts", pa.list_(pa.int64())),
    ("lot", pa.int64()),
    ("grams", pa.binary()),
    ("gram_counts", pa.binary()),
    ("short", pa.binary()),
    ("short_counts", pa.binary()),
]


class Block:
    """What one task has read of a block of documents."""

    def __init__(self, number: int) -> None:
        self.number, self.parts, self.size = number, 0, 0
        self.words, self.counts = Numbers(), np.zeros(0, dtype=np.int64)
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, ids: list[int], learn: np.ndarray, texts: list[bytes]) -> dict:
        """Count some documents, and return their row."""
        lengths = [len(text) for text in texts]
        numbers = [self.words.of(text) for text in texts]
        learnt = np.concatenate([np.zeros(0, dtype=np.int64), *(own for own, used in zip(numbers, learn) if used)])
        counts = np.bincount(learnt, minlength=len(self.words))
        counts[: len(self.counts)] += self.counts
        self.counts = counts
        grams, used = grams_of(texts), np.repeat(learn, lengths)
        # Counting sorts the grams, which is far faster here than hashing them.
        others, n = np.unique(grams[~used], return_counts=True)
        self.grams += [np.unique(grams[used], return_counts=True), (others, 0 * n)]
        if len(self.grams) > 10:
            self.grams = [summed(self.grams)]
        text = b"".join(texts)
        row = {"part": self.parts, "ids": ids, "lengths": lengths, "texts": pa.compress(text, codec="zstd", asbytes=True)}
        self.parts, self.size = self.parts + 1, self.size + len(text)
        return row

    def vocabulary(self) -> Iterator[dict]:
        """Rows of the block's words and grams, and how often documents to learn from have them."""
        words = list(self.words)
        for first in range(0, len(words), 10_000):
            yield {"first": first, "words": words[first : first + 10_000], "counts": self.counts[first : first + 10_000]}
        grams, counts = summed(self.grams)
        lots = grams // SIGNS ** (ORDER - SHORT) * 2_654_435_761 % 2**32 * LOTS // 2**32
        order = np.argsort(lots, kind="stable")
        bounds = np.flatnonzero(np.diff(lots[order])) + 1
        for own in np.split(order, bounds):
            yield {"lot": lots[own[0]], "grams": packed(grams[own]), "gram_counts": counts[own].tobytes()}
        short, counts = summed([(shortened(grams, ORDER - SHORT), counts)])
        yield {"short": packed(short[counts > 0]), "short_counts": counts[counts > 0].tobytes()}


def text_blocks(docs: DataFrame, most: int = BLOCK_WORDS) -> DataFrame:
    """Cut ``doc_id, learn, text`` into blocks of documents with their words and grams.

    Rows are some documents (``part``: their place in the block; ``ids``, and their coded
    ``texts`` in a row with their ``lengths``), some of a block's words (``words`` from number
    ``first`` on), some of its grams (of one ``lot``) or what follows its ``short`` contexts.
    """
    schema = pa.schema(_BLOCK_FIELDS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(TaskContext.get().partitionId() << 24)

        def rows(own: Iterable[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block.number, **row} for row in own], schema)

        for batch in batches:
            texts = [coded(text.as_py()) for text in batch.column(2)]
            ids, learn = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=bool)
            places = np.cumsum([len(text) for text in texts], dtype=np.int64) // PART_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(texts)]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                yield rows([block.add(ids[start:end], learn[start:end], texts[start:end])])
                if len(block.words) > most or block.size > BLOCK_BYTES:
                    yield rows(block.vocabulary())
                    block = Block(block.number + 1)
        if block.parts:
            yield rows(block.vocabulary())

    return docs.mapInArrow(
        cut,
        "block long, part long, ids array<long>, lengths array<long>, texts binary, first long, words array<binary>, "
        "counts array<long>, lot long, grams binary, gram_counts binary, short binary, short_counts binary",
    )


def _short_followers(blocks: DataFrame) -> list[Followers]:
    """Followers of the contexts that all tasks share: at most 257 ** 3 counts, for any corpus."""

    def merged(tables: Iterable[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, dtype=np.int64)
        return summed([(none, none), *((unpacked(keys), np.frombuffer(counts, dtype=np.int64)) for keys, counts in tables)])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = merged(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield pa.RecordBatch.from_pydict({"short": [packed(keys)], "short_counts": [counts.tobytes()]})

    tables = blocks.where("short is not null").select("short", "short_counts")
    tables = tables.repartition(tables.count() // 50 + 1).mapInArrow(joined, "short binary, short_counts binary")
    return followers(*merged(map(tuple, tables.collect())), SHORT)


def _gram_scores(blocks: DataFrame) -> DataFrame:
    """Log-probabilities of every block's grams: ``block, grams, scores``."""
    short = blocks.sparkSession.sparkContext.broadcast(_short_followers(blocks))

    def scored(own: pa.Table) -> pa.Table:
        grams = [unpacked(keys) for keys in own.column("grams").to_pylist()]
        counts = [np.frombuffer(n, dtype=np.int64) for n in own.column("gram_counts").to_pylist()]
        keys, sums = summed(zip(grams, counts))
        scores = log_chances(keys, followers(keys, sums, ORDER, short.value))
        found = [scores[np.searchsorted(keys, wanted)].tobytes() for wanted in grams]
        return pa.table({"block": own.column("block"), "grams": own.column("grams"), "scores": pa.array(found, pa.binary())})

    lots = blocks.where("lot is not null").select("lot", "block", "grams", "gram_counts")
    return lots.groupBy("lot").applyInArrow(scored, "block long, grams binary, scores binary")


def _word_counts(blocks: DataFrame, task_words: int) -> DataFrame:
    """How often training texts have every block's words: ``block, numbers, counts``; rows
    without a block hold the ``total`` of some words' counts and how many are ``distinct``."""
    vocabulary = blocks.where("words is not null").select("block", "first", "words", "counts")
    size = vocabulary.agg(F.sum(F.size("words"))).first()[0] or 0
    words = vocabulary.select("block", "first", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "own")).select(
        F.col("own.words").alias("word"), F.col("own.counts").alias("count"), "block", (F.col("first") + F.col("at")).alias("number")
    )
    fields = [("block", pa.int64()), ("numbers", pa.binary()), ("counts", pa.binary()), ("total", pa.int64()), ("distinct", pa.int64())]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [batch for batch in batches if batch.num_rows]) else None
        if rows is None:
            return
        words = rows.column("word").combine_chunks().dictionary_encode().indices.to_numpy()
        sums = np.zeros(words.max() + 1, dtype=np.int64)
        np.add.at(sums, words, rows.column("count").to_numpy())
        blocks, numbers = rows.column("block").to_numpy(), rows.column("number").to_numpy()
        order = np.lexsort((numbers, blocks))
        found: list[dict] = [{"total": int(sums.sum()), "distinct": int((sums > 0).sum())}]
        for own in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            found.append({"block": blocks[own[0]], "numbers": packed(numbers[own]), "counts": sums[words[own]].tobytes()})
        yield pa.RecordBatch.from_pylist(found, pa.schema(fields))

    return words.repartition(size // task_words + 1, "word").mapInArrow(
        counted, "block long, numbers binary, counts binary, total long, distinct long"
    )


def text_scores(
    docs: DataFrame,
    learn: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    block_words: int = BLOCK_WORDS,
    task_words: int = TASK_WORDS,
) -> DataFrame:
    """Score every text with a model of those for which ``learn`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are the words
    between white space, A-Z in lower case, and one end for each text; known ones occur in
    training texts, which have ``train_tokens`` in all.  ``score`` is the log-probability (base
    10) of the text, ``base_score`` the one by smoothed token counts alone.  A null or empty text
    is one end.  Without training texts every byte is as likely as any other.
    """
    chosen = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.col(text).cast("binary").alias("text"),
    )
    blocks = saved(text_blocks(chosen, block_words), "text_blocks")
    counts = saved(_word_counts(blocks, task_words), "word_counts")
    sums = counts.agg(F.sum("total").alias("total"), F.sum("distinct").alias("distinct")).first()
    total = sums["total"] or 0
    floor = np.log10(total + 0.1 * ((sums["distinct"] or 0) + 1))
    values = counts.where("block is not null").select("block", "numbers", "counts").unionByName(_gram_scores(blocks), allowMissingColumns=True)

    def scores_of(own: pa.Table, values: pa.Table) -> pa.Table:
        words = values.filter(values.column("numbers").is_valid())
        numbers = np.concatenate([unpacked(own) for own in words.column("numbers").to_pylist()])
        count = np.zeros(len(numbers), dtype=np.int64)
        count[numbers] = np.frombuffer(b"".join(words.column("counts").to_pylist()), dtype=np.int64)
        base = np.log10(count + 0.1) - floor
        lots = values.filter(values.column("grams").is_valid())
        grams = pd.Index(np.concatenate([unpacked(keys) for keys in lots.column("grams").to_pylist()]))
        scores = np.frombuffer(b"".join(lots.column("scores").to_pylist()))
        rows, known = [], Numbers()  # numbers words as before, since the parts come in the same order
        for part in own.sort_by("part").to_pylist():
            ends = np.cumsum(part["lengths"])
            starts = ends - part["lengths"]
            joined = pa.decompress(part["texts"], int(ends[-1]), codec="zstd", asbytes=True)
            texts = [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
            chances = np.add.reduceat(scores[grams.get_indexer(grams_of(texts))], starts)
            for number, text, chance in zip(part["ids"], texts, chances.tolist()):
                numbers = known.of(text)
                rows.append((number, len(numbers), int((count[numbers] > 0).sum()), total, base[numbers].sum(), chance))
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [pa.int64()] * 4 + [pa.float64()] * 2
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    texts = blocks.where("texts is not null").select("block", "part", "ids", "lengths", "texts")
    return texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        scores_of, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
