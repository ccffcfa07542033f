"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``bits`` differing bits have at least ``8 - bits`` equal bytes.  An
inverted index leads from the values of three byte positions to the fingerprints that
have them; its position groups are chosen so that every such pair meets in one.  For each
pair that meets, the equal bytes of all positions are counted, pairs with the guaranteed
number are kept, and their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buckets import Group, bucket_links
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import word_bounds
from tidemark.llm.tables import saved
from tidemark.llm.workers import release

MOST_BITS = 3
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_POSITIONS = 256 * np.arange(8)


def simhash(text: str | None, size: int = 3) -> int:
    """The 64-bit fingerprint of the word shingles of a text, repeats included.

    A-Z count as a-z and ASCII white space parts words.  A bit is set if more than half
    of the shingles' xxHash digests (seed 42) have it; without words no bit is.
    """
    data = b" ".join((text or "").encode("utf-8").lower().split())
    if not data:
        return 0
    starts, ends = word_bounds(data)
    span = min(size, len(starts))
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts[: len(starts) - span + 1].tolist(), ends[span - 1 :].tolist())
    hashes = np.array([digest(data[start:end], 42) for start, end in bounds], dtype="<u8")
    places = (hashes.view(np.uint8).reshape(-1, 8) + _POSITIONS).ravel()
    by_byte = np.bincount(places, minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = 2 * by_byte.ravel() > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(size: int = 3) -> Callable[[Column], Column]:
    """A Column function ``text -> long`` with the fingerprint's 64 bits."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        for batch in batches:
            values = np.array([simhash(text.as_py(), size) for text in batch], dtype=np.uint64)
            yield pa.array(values.view(np.int64))

    return fingerprints


def _near(bits: int) -> Callable:
    def near(group: Group) -> Callable[[int, np.ndarray], np.ndarray]:
        values = group["fingerprint"]

        def linked(at: int, others: np.ndarray) -> np.ndarray:
            differing = values[others] ^ values[at]
            equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            kept = equal_bytes >= 8 - bits
            kept[kept] = np.bitwise_count(differing[kept].view(np.uint64)) <= bits
            return kept

        return linked

    return near


def simhash_groups(
    docs: DataFrame, size: int = 3, bits: int = MOST_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of every document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``bits`` (0 to 3) of 64 bits are linked,
    and so are those linked through others; ``component_id`` is the smallest ``doc_id``
    of the group, a document without links being its own.  Texts that are null or
    without words have fingerprint zero and are linked like any other.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must lie between 0 and {MOST_BITS}")
    chosen = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(size)(F.col(text)).alias("fingerprint"))
    prints = saved(chosen, "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # Five equal bytes of eight: one half of the fingerprint has three of them at least.
    whole = (1 << 64) - 1
    halves = [0xFFFFFFFF ^ (0xFF << (8 * left_out)) for left_out in range(4)]
    masks = [mask << shift for shift in (0, 32) for mask in halves]
    signed = [mask - (1 << 64) if mask >> 63 else mask & whole for mask in masks]
    entries = [
        F.struct(F.lit(number).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))
        for number, mask in enumerate(signed)
    ]
    index = distinct.withColumn("entry", F.explode(F.array(*entries))).select("entry.*", "node", "fingerprint")
    links = bucket_links(index, ["positions", "bytes"], "node", _near(bits))
    groups = distinct.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
