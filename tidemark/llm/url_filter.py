"""Allow and block rules for urls, in a sorted array of digests on disk.

The rules lie in one file: their 64-bit xxHash digests in ascending order, and the rule
strings.  Every executor gets the file once and its Python workers map it into memory
together.  A batch of urls is looked up with one vectorised binary search, and each hit
is confirmed against the stored string, so equal digests of different strings do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.session import unique_name, work_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_mapped: dict[str, RuleFile] = {}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is
    for want of ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def pack_rules(rules: Iterable[tuple[str, str, bool]]) -> bytes:
    """The rule file for ``(host, path, allow)``; the last of equal rules counts."""
    latest = {host + path: (host, path, allow) for host, path, allow in rules}
    keyed = sorted((xxhash.xxh64_intdigest(text.encode()), text) for text in latest)
    texts = [text.encode() for _, text in keyed]
    picked = [latest[text] for _, text in keyed]
    return b"".join(
        [
            np.array([len(keyed)], dtype="<u8").tobytes(),
            np.array([key for key, _ in keyed], dtype="<u8").tobytes(),
            np.cumsum([0, *map(len, texts)]).astype("<u8").tobytes(),
            np.array([len(host.encode()) for host, _, _ in picked], dtype="<u4").tobytes(),
            np.array([allow for _, _, allow in picked], dtype="u1").tobytes(),
            *texts,
        ]
    )


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count = int(data[:8].view("<u8")[0])
        marks = np.cumsum([8, 8 * count, 8 * (count + 1), 4 * count, count])
        self.keys = data[marks[0] : marks[1]].view("<u8")
        self.ends = data[marks[1] : marks[2]].view("<u8")
        self.host_sizes = data[marks[2] : marks[3]].view("<u4")
        self.allows = data[marks[3] : marks[4]]
        self.texts = data[marks[4] :]
        #: The label counts and path lengths that rules have: no other part of a url can match.
        self.shapes: dict[int, set[int]] = {}
        for row in range(count):
            host, path = self.rule(row)
            self.shapes.setdefault(host.count(b".") + 1, set()).add(len(path))

    def rule(self, row: int) -> tuple[bytes, bytes]:
        text = self.texts[int(self.ends[row]) : int(self.ends[row + 1])].tobytes()
        return text[: self.host_sizes[row]], text[self.host_sizes[row] :]

    def candidates(self, host: str, path: str) -> Iterator[tuple[bytes, bytes]]:
        """Parts of a url that a rule could equal: the host or a parent domain of it,
        with a prefix of the path."""
        name, way = host.encode(), path.encode()
        for labels, sizes in self.shapes.items():
            parts = name.rsplit(b".", labels)
            if len(parts) < labels:
                continue
            domain = name if len(parts) == labels else name[len(parts[0]) + 1 :]
            for size in sizes:
                if size <= len(way):
                    yield domain, way[:size]

    def longest(self, urls: list[tuple[str, str]]) -> list[int]:
        """For each host and path the row of the longest rule that fits, or -1."""
        best, sizes = [-1] * len(urls), [-1] * len(urls)
        owners, tried = [], []
        for at, (host, path) in enumerate(urls):
            for candidate in self.candidates(host, path):
                owners.append(at)
                tried.append(candidate)
        digests = np.array([xxhash.xxh64_intdigest(a + b) for a, b in tried], dtype=np.uint64)
        rows = np.searchsorted(self.keys, digests)
        inside = np.minimum(rows, max(0, len(self.keys) - 1))
        hits = np.flatnonzero(self.keys[inside] == digests) if len(self.keys) else []
        for hit in hits:
            row = int(rows[hit])
            while row < len(self.keys) and self.keys[row] == digests[hit]:
                if self.rule(row) == tried[hit]:
                    size = len(tried[hit][0]) + len(tried[hit][1])
                    if size > sizes[owners[hit]]:
                        best[owners[hit]], sizes[owners[hit]] = row, size
                row += 1
        return best


def _publish(spark: SparkSession, content: bytes) -> str:
    """Put a file into the shared work folder and have Spark bring it to every executor."""
    name = unique_name("url_rules")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/{name}")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = store.create(path)
    for start in range(0, len(content), 1 << 20):
        stream.write(bytearray(content[start : start + (1 << 20)]))
    stream.close()
    spark.sparkContext.addFile(store.makeQualified(path).toString())
    return name


def url_judge(
    spark: SparkSession, rules: Iterable[tuple[str, str, bool]], otherwise: bool = True
) -> Callable[[Column, Column], Column]:
    """A Column function ``(host, path) -> struct<rule: string, verdict: string>``.

    ``rules`` are ``(host, path, allow)``.  A rule fits its host and all subdomains when
    the url's path starts with the rule's; of several the longest (host and path
    together) decides.  Without one ``rule`` is null and ``otherwise`` decides: a url that
    no list names is allowed unless the caller says otherwise.  Null hosts and paths
    count as empty.
    """
    name = _publish(spark, pack_rules(rules))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        if name not in _mapped:
            _mapped[name] = RuleFile(SparkFiles.get(name))
        file = _mapped[name]
        for hosts, paths in batches:
            urls = [(host or "", path or "") for host, path in zip(hosts.to_pylist(), paths.to_pylist())]
            rows = file.longest(urls)
            found = [b"".join(file.rule(row)).decode() if row >= 0 else None for row in rows]
            allows = [bool(file.allows[row]) if row >= 0 else otherwise for row in rows]
            verdicts = ["allow" if allow else "block" for allow in allows]
            yield pa.StructArray.from_arrays(
                [pa.array(found, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"]
            )

    return judge
