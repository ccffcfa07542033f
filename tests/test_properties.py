"""The one-plan merge equals applying batches one at a time, on random feeds."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.merge import sync_changes
from tidemark.specs import FeedSpec, SyncOptions

SCHEMA = "change_id long, k1 string, k2 string, created string, op string, seq long, batch string"
FEED = FeedSpec(keys=("k1", "k2"), seq="seq", tiebreak=("change_id",))
MAPPING = {"change_id": "change_id", "k1": "k1", "k2": "k2", "created": "created", "source_batch": "batch"}


def fold(rows, opts: SyncOptions):
    """Apply batches in order, one rule at a time, in plain Python."""

    def key(r):
        return (r[1], r[2])

    def same_key(a, b):
        if opts.null_safe:
            return a == b
        return all(x is not None and x == y for x, y in zip(a, b))

    def order(r):
        return (r[5] is not None, r[5] if r[5] is not None else 0, r[0])

    target = []
    for b in sorted({r[6] for r in rows}):
        batch = [r for r in rows if r[6] == b and r[4] is not None]
        if opts.deletes == "ignore":
            batch = [r for r in batch if r[4] != "D"]
        dels = [r for r in batch if r[4] == "D"]
        if dels:
            dkeys = [key(r) for r in dels]
            dparts = {r[3] for r in dels}
            target = [
                h
                for h in target
                if not (
                    any(same_key(key(h), k) for k in dkeys)
                    and (opts.scope == "table" or h[3] in dparts)
                )
            ]
        if opts.versions == "latest":
            newest = {}
            for r in batch:
                k = key(r)
                if k not in newest or order(r) > order(newest[k]):
                    newest[k] = r
            ups = [r for r in newest.values() if r[4] != "D"]
        else:
            ups = [r for r in batch if r[4] != "D"]
        target = [
            h
            for h in target
            if not any(
                same_key(key(h), key(u)) and (opts.scope == "table" or h[3] == u[3]) for u in ups
            )
        ] + ups
    return sorted(r[0] for r in target)


values = st.sampled_from
row = st.tuples(
    values(["a", "b", "c", None]),
    values(["x", "y"]),
    values(["p1", "p2", "p3", None]),
    values(["I", "U", "D", "D", "d", None]),
    st.one_of(st.none(), st.integers(0, 3)),
    values(["b1", "b2", "b3", "b4"]),
)
options = st.sampled_from(
    [
        SyncOptions("apply", "latest", "partition", True),
        SyncOptions("ignore", "latest", "partition", True),
        SyncOptions("apply", "latest", "table", True),
        SyncOptions("apply", "all", "partition", False),
        SyncOptions("ignore", "all", "partition", False),
        SyncOptions("apply", "all", "partition", True),
    ]
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14), options)
def test_merge_matches_batch_by_batch(spark, raw, opts):
    rows = [(i + 1, *r) for i, r in enumerate(raw)]
    feed = spark.createDataFrame(rows, SCHEMA)
    out = sync_changes(feed, FEED, MAPPING, ("k1", "k2"), ("created",), opts)
    assert sorted(r.change_id for r in out.collect()) == fold(rows, opts)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14), st.sampled_from(["b1", "b2", "b3"]))
def test_split_runs_equal_one_run(spark, raw, cut):
    rows = [(i + 1, *r) for i, r in enumerate(raw)]
    feed = spark.createDataFrame(rows, SCHEMA)
    whole = sync_changes(feed, FEED, MAPPING, ("k1", "k2"), ("created",))
    first = sync_changes(feed.where(f"batch <= '{cut}'"), FEED, MAPPING, ("k1", "k2"), ("created",))
    second = sync_changes(
        feed.where(f"batch > '{cut}'"), FEED, MAPPING, ("k1", "k2"), ("created",), existing=first
    ) if feed.where(f"batch > '{cut}'").count() else first
    assert sorted((r.change_id, r.source_batch) for r in whole.collect()) == sorted(
        (r.change_id, r.source_batch) for r in second.collect()
    )


RANK_SCHEMA = "change_id long, k1 string, k2 string, op string, seq long, bucket long"
rank_row = st.tuples(
    values(["a", "b", None]),
    values(["x", None]),
    values(["I", "U", "D", None]),
    st.one_of(st.none(), st.integers(0, 9)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rank_row, min_size=1, max_size=20), st.integers(1, 4))
def test_bucketed_ranking_equals_one_window(spark, raw, width):
    from pyspark.sql import functions as F

    from tidemark.operators.changes import rank_versions

    # repeated rows share a change id, as redelivered copies do
    rows = [(i // 2 + 1 if i % 5 == 0 else i + 100, *r) for i, r in enumerate(raw)]
    rows = [(cid, k1, k2, op, seq, None if seq is None else seq // width) for cid, k1, k2, op, seq in rows]
    df = spark.createDataFrame(rows, RANK_SCHEMA)
    feed = FeedSpec(keys=("k1", "k2"), seq="seq", tiebreak=("change_id",))
    got = rank_versions(df, feed, bucket=F.col("bucket"))
    expected = {}
    live = [r for r in rows if r[3] is not None]
    for key in {(r[1], r[2]) for r in live}:
        mine = sorted(
            (r for r in live if (r[1], r[2]) == key),
            key=lambda r: (r[4] is not None, r[4] if r[4] is not None else 0, r[0]),
            reverse=True,
        )
        for rank, r in enumerate(mine, 1):
            expected.setdefault((r[0], r[1], r[2], r[4]), []).append(rank)
    seen = {}
    for r in got.collect():
        seen.setdefault((r.change_id, r.k1, r.k2, r.seq), []).append(r.version_rank)
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in expected.items()}
