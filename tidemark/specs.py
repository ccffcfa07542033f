"""Descriptions of feeds, targets and sync options.

A feed is a change log: rows carrying a key, an optional change-type column, an
order column (extraction time) and the ingestion batch they arrived in.  A target is
a keyed table partitioned by one or more columns.  ``SyncOptions`` picks between the
semantic variants of applying one to the other.
"""

from __future__ import annotations

from dataclasses import dataclass

DELETE_CODE = "D"  # change-type value that marks a tombstone; compared exactly


def as_tuple(names: str | tuple[str, ...] | list[str] | None) -> tuple[str, ...]:
    """Normalise one column name or a sequence of names to a tuple.

    A single string is one column, never a sequence of characters.
    """
    if names is None:
        return ()
    if isinstance(names, str):
        return (names,)
    return tuple(names)


@dataclass(frozen=True)
class TableSpec:
    """A keyed, partitioned table: its catalog name, key and partition columns."""

    name: str
    keys: tuple[str, ...]
    partitions: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", as_tuple(self.keys))
        object.__setattr__(self, "partitions", as_tuple(self.partitions))


@dataclass(frozen=True)
class FeedSpec:
    """A change feed.

    ``op`` names the change-type column (``None``: every row is an upsert), ``seq``
    the column ordering a key's versions inside a batch (``None``: no order, only the
    batch), ``batch`` the ingestion-batch column, and ``tiebreak`` further ordering
    columns used when ``seq`` ties.
    """

    keys: tuple[str, ...]
    batch: str = "batch"
    op: str | None = "op"
    seq: str | None = "seq"
    tiebreak: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", as_tuple(self.keys))
        object.__setattr__(self, "tiebreak", as_tuple(self.tiebreak))


@dataclass(frozen=True)
class SyncOptions:
    """How a feed is applied to its target.

    deletes   ``"apply"``: a batch's tombstones remove target rows before its upserts;
              ``"ignore"``: tombstones are dropped and a deleted key keeps its last
              live version.
    versions  ``"latest"``: each key's newest row of a batch is applied;
              ``"all"``: every live row of a batch is written.
    scope     ``"partition"``: an upsert or delete matches target rows on key and
              partition; ``"table"``: on key alone, so moved keys leave nothing behind.
    null_safe ``True``: NULL key parts match each other; ``False``: a row with a NULL
              key part is never matched, so it is never replaced or deleted.
    """

    deletes: str = "apply"
    versions: str = "latest"
    scope: str = "partition"
    null_safe: bool = True

    def __post_init__(self) -> None:
        if self.deletes not in ("apply", "ignore"):
            raise ValueError(f"deletes must be 'apply' or 'ignore', not {self.deletes!r}")
        if self.versions not in ("latest", "all"):
            raise ValueError(f"versions must be 'latest' or 'all', not {self.versions!r}")
        if self.scope not in ("partition", "table"):
            raise ValueError(f"scope must be 'partition' or 'table', not {self.scope!r}")
