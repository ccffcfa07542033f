"""The Merkle manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOC_SCHEMA, doc, odd_docs
from tidemark.llm import merkle_manifest as mm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    rows = [leaves]
    while len(rows[-1]) > 1:
        rows.append([sha("".join(rows[-1][at : at + 2])) for at in range(0, len(rows[-1]), 2)])
    return rows


def way_up(rows, at, own):
    siblings = []
    for row in rows[:-1]:
        other = row[at ^ 1 : (at ^ 1) + 1]
        siblings += other
        own = sha("".join(other + [own] if at & 1 else [own] + other))
        at >>= 1
    return siblings, own


def expected(rows):
    """``(key, leaf, subroot, root, siblings, claimed_root)`` of rows ``(group, key, leaf, claimed)``."""
    groups = defaultdict(list)
    for group, key, leaf, claimed in rows:
        groups[group].append((key is not None, key or 0, leaf, claimed))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    found = []
    for number, name in enumerate(names):
        for at, (known, key, leaf, claimed) in enumerate(sorted(groups[name])):
            inside, own = way_up(trees[name], at, claimed)
            above, own = way_up(top, number, own)
            found.append((key if known else None, leaf, trees[name][-1][0], top[-1][0], "".join(inside + above), own))
    return sorted(found, key=repr)


def checked(docs, levels=10):
    own = mm.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")])
    claimed = F.when(F.col("doc_id") % 3 == 0, F.sha2(F.lit("other"), 256)).otherwise(own)
    found = mm.merkle_manifest(docs, own, claimed, block_levels=levels).drop("sides").collect()
    rows = []
    for row in docs.select("doc_id", "lang", "text").collect():
        leaf = sha("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))
        rows.append((row.lang, row.doc_id, leaf, sha("other") if row.doc_id is not None and row.doc_id % 3 == 0 else leaf))
    assert sorted(map(tuple, found), key=repr) == expected(rows)


@pytest.mark.parametrize("levels", [2, 10])
def test_tree_of_any_size_equals_a_plain_one(spark, levels):
    sizes = {None: 1, "": 2, "en": 37, "é": 5, "zz": 16}
    rows = [doc(number, f"text {number}", lang) for lang, size in sizes.items() for number in range(size)]
    checked(spark.createDataFrame(rows, DOC_SCHEMA), levels)


def test_odd_and_repeated_rows(spark):
    docs = odd_docs(spark).withColumn("digest", F.lit("a column of the same name"))
    checked(docs.union(docs.limit(3)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))))


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA)
    assert mm.merkle_manifest(docs, mm.row_digest([F.col("text")])).count() == 0


def test_a_version_shares_what_it_does_not_change():
    old = mm.grown([sha(str(number)) for number in range(8)], 3)
    new = mm.with_leaf(old, 3, 5, sha("new"))
    assert new.left is old.left and new.right.right is old.right.right
    assert new.digest == tree([sha("new" if number == 5 else str(number)) for number in range(8)])[-1][0]
