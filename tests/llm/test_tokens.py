"""Token counts, byte-level BPE and packing against the tokenizer libraries themselves."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, doc, odd_docs, prose
from tidemark.llm.bpe_files import SPLIT_PATTERN, read_ranks
from tidemark.llm.merge_replay import MergeReplay, bpe_coder, bpe_round_trip
from tidemark.llm.packing import ChunkEncoder, pack, pack_lengths, token_pieces
from tidemark.llm.token_counts import line_lengths, section_token_counter, tokens_by_section


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encoding(name):
    with open(tokenizer_file(name), "rb") as file:
        ranks = read_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_the_library_and_decodes_to_the_text(spark):
    expected = reference_encoding("byte_bpe_multi_50k.tiktoken")
    encode, decode = bpe_coder(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rows = odd_docs(spark).select("doc_id", "text", encode("text").alias("ids"))
    found = rows.select("doc_id", "text", "ids", decode("ids").alias("back")).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        assert row["ids"] == expected.encode_ordinary(row["text"] or ""), row["text"]
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_merge_replay_on_random_words():
    expected = reference_encoding("byte_bpe_multi_50k.tiktoken")
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        coder = MergeReplay(file.read())
    pick = random.Random(3)
    letters = "aabeeinorstthéüñ "
    texts = ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(5000)]
    found = [np.frombuffer(ids, dtype="<i4").tolist() for ids in coder.encode(texts)]
    assert found == [expected.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("deciding", ["first", "middle", "last"])
def test_section_counts_add_up_to_the_whole_document(spark, deciding):
    expected = reference_encoding("byte_bpe_50k.tiktoken")
    count = section_token_counter(spark, tokenizer_file("byte_bpe_50k.tiktoken"), deciding)
    docs = odd_docs(spark).withColumn("lengths", line_lengths(F.coalesce("text", F.lit(""))))
    for row in docs.select("text", "lengths", count("text", "lengths").alias("n")).collect():
        assert len(row["n"]) == (row["text"] or "").count("\n") + 1
        assert sum(row["n"]) == len(expected.encode_ordinary(row["text"] or ""))
    assert docs.select(count("text", F.lit(None).cast("array<int>")).alias("n")).first()["n"] == []


def test_a_token_across_a_border_goes_where_its_deciding_character_is():
    first, last, lengths = np.array([0, 2, 6]), np.array([1, 5, 6]), np.array([3, 4])
    assert tokens_by_section(first, last, lengths, "first").tolist() == [2, 1]
    assert tokens_by_section(first, last, lengths, "middle").tolist() == [1, 2]
    assert tokens_by_section(first, last, lengths, "last").tolist() == [1, 2]


def test_pieces_carry_the_library_ids(spark):
    expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected.encode_special_tokens = True
    docs = odd_docs(spark)
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 0, 2048).collect()
    by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: (row["doc_id"], row["piece"])):
        by_doc[piece["doc_id"]].append(piece)
    assert len(by_doc) == len(ODD_TEXTS)
    for number, text in enumerate(ODD_TEXTS):
        ids = np.array([*expected.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cut = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        assert [row["length"] for row in by_doc[number]] == [len(own) for own in cut]
        assert [row["ids_crc32"] for row in by_doc[number]] == [zlib.crc32(own.tobytes()) for own in cut]
        assert [row["start"] for row in by_doc[number]] == [2048 * at for at in range(len(cut))]


def test_packing_places_every_piece_once_without_gaps(spark):
    docs = spark.createDataFrame([doc(n, prose(n, 5 + 37 * n % 900)) for n in range(400)], DOC_SCHEMA)
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 0, 2048)
    rows = pack(pieces, 2048, rows_at_once=150).collect()
    assert len({(row["doc_id"], row["piece"]) for row in rows}) == len(rows) == pieces.count()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("seed", range(3))
def test_packing_comes_close_to_the_fewest_sequences(seed):
    lengths = np.random.default_rng(seed).integers(1, 1200, 5000)
    sequence, _ = pack_lengths(lengths, 2048)
    assert len(set(sequence.tolist())) <= -(-lengths.sum() // 2048) + 2


def test_packing_ties_full_pieces_and_empty_input(spark):
    sequence, offset = pack_lengths(np.array([2048, 1024, 1024, 2048, 1]), 2048)
    assert len(set(sequence.tolist())) == 4 and sorted(offset.tolist())[-1] == 1024
    none = spark.createDataFrame([], DOC_SCHEMA)
    assert pack(token_pieces(none, tokenizer_file("word_bpe_49k.json"), 0, 2048), 2048).count() == 0


def test_every_letter_packs_as_the_tokenizer_encodes_it():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        encoder = ChunkEncoder(file.read())
    letters = [letter for letter in map(chr, range(0xA0, 0x2D00)) if letter.isalpha()]
    texts = [f"{letter} a1{letter} -{letter}2 {letter}b" for letter in letters]
    expected = [one.ids for one in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_lines_add_up_to_the_text(spark):
    lengths = odd_docs(spark).where("text is not null").select(F.length("text"), line_lengths(F.col("text"))).collect()
    assert all(sum(lines) == size for size, lines in lengths)


def test_round_trip_in_one_step_equals_both_steps(spark):
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encode, decode = bpe_coder(spark, file)
    found = odd_docs(spark).select(bpe_round_trip(spark, file)("text").alias("own"), encode("text").alias("ids"))
    for row in found.select("own", "ids", decode("ids").alias("decoded")).collect():
        assert (row.own.ids, row.own.decoded) == (row.ids, row.decoded)
