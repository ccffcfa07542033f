"""Near-duplicate operators against brute force over all pairs."""

import numpy as np
import pytest
import xxhash

from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, doc, odd_docs, prose
from tidemark.llm.components import connected_components
from tidemark.llm.simhash_dedup import simhash, simhash_groups
from tidemark.llm.vector_dedup import ForestPlan, vector_groups


def brute_components(nodes, linked):
    """The smallest node that each node reaches."""
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(own, seed=42) for own in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(own >> bit & 1 for own in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(8, 40)] + [(3, 3), (1, 2), (2, 1), (1, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {node for link in links for node in link} - {3}
    assert {row["node"]: row["component"] for row in found} == brute_components(nodes, [link for link in links if link != (3, 3)])
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def edited(text, seed, edits):
    words, random = text.split(), np.random.default_rng(seed)
    for at in random.choice(len(words), edits, replace=False):
        words[at] = f"new{seed}"
    return " ".join(words)


def test_simhash_groups_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *(prose(n, 60) for n in range(150))]
    texts += [edited(prose("base", 400), seed, 1 + seed % 3) for seed in range(120)]
    texts += [prose("copied", 50).upper()] * 30
    docs = spark.createDataFrame([doc(n, text) for n, text in enumerate(texts)], DOC_SCHEMA)
    prints = [plain_simhash(text) for text in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = brute_components(range(len(texts)), links)
    found = {row["doc_id"]: row for row in simhash_groups(docs).collect()}
    assert {n: row["fingerprint"] % (1 << 64) for n, row in found.items()} == dict(enumerate(prints))
    assert {n: row["component_id"] for n, row in found.items()} == expected
    assert len(set(expected.values())) < len(texts) - 60


def test_simhash_groups_when_buckets_are_split(spark, monkeypatch):
    from tidemark.llm import buckets, simhash_dedup

    split = lambda *args: buckets.bucket_links(*args, max_rows=7)
    docs = spark.createDataFrame([doc(n, edited(prose("base", 400), n, 1 + n % 3)) for n in range(120)], DOC_SCHEMA)
    whole = {row["doc_id"]: row["component_id"] for row in simhash_groups(docs).collect()}
    monkeypatch.setattr(simhash_dedup, "bucket_links", split)
    assert {row["doc_id"]: row["component_id"] for row in simhash_groups(docs).collect()} == whole


def test_simhash_groups_without_documents_and_odd_bits(spark):
    assert simhash_groups(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    assert simhash(None) == simhash(" \n") == 0
    with pytest.raises(ValueError):
        simhash_groups(odd_docs(spark), bits=4)


def clustered_vectors(seed, groups, each, size=16):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((groups, size))
    return np.concatenate([centre + 0.12 * random.standard_normal((each, size)) for centre in centres]).astype(np.float32)


def test_vector_groups_equal_brute_force(spark):
    good = clustered_vectors(1, 60, 12)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    vectors = [*good.tolist(), *good[:5].tolist(), *(3 * good[5:9]).tolist(), *odd]
    rows = [(n, vector, "x") for n, vector in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component_id string")
    usable = np.array(vectors[: len(vectors) - len(odd)], dtype=np.float64)
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in zip(*np.nonzero(np.tril(close, -1)))]
    expected = brute_components(range(len(vectors)), links)
    plan = ForestPlan(trees=8, leaf_rows=80, rows_per_task=200, sample_rows=500)
    found = {row["vec_id"]: row for row in vector_groups(frame, 0.95, plan).collect()}
    assert len(found) == len(vectors)
    assert {n: row["component_id"] for n, row in found.items()} == expected
    assert [found[n]["n_links"] for n in range(len(usable))] == (close.sum(axis=1) - 1).tolist()
    assert all(row["kept"] == (n == row["component_id"]) for n, row in found.items())
    assert all(found[n]["n_links"] == 0 for n in range(len(usable), len(vectors)))


def test_vector_groups_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_groups(spark.createDataFrame([], schema)).count() == 0
    assert vector_groups(spark.createDataFrame([(4, None)], schema)).first()["component_id"] == 4


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [3.0, 0.1]), (4, [1.0, 0.0]), (5, [1.0]), (6, [])]
    found = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((row.vec_id, row.n_links, row.component_id) for row in found) == [
        (0, 2, 0), (1, 1, 1), (2, 1, 1), (3, 2, 0), (4, 2, 0), (5, 0, 5), (6, 0, 6),
    ]
