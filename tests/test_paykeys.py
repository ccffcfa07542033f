"""Owner moves of payment keys, against a plain Python computation on built rows."""

import datetime as dt

from tidemark.plans.paykeys import owner_moves
from tidemark.sources.schemas import PAYMENT_KEYS

D1, D2, D3 = dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 1, 19)
T = dt.datetime(2023, 12, 1)
# keys and accounts made up for the test
ROWS = [
    (D1, 3, 10, 100, "PF", 10, "k1", T),
    (D2, 3, 10, 100, "PF", 10, "k1", T),
    (D3, 3, 11, 100, "PF", 10, "k1", T),  # branch moves
    (D1, 4, 20, 200, "PJ", 10, "k2", T),
    (D1, 4, 20, 200, "PJ", 10, "k2", T),  # repeated row
    (D2, 4, 21, 201, "PJ", None, "k2", T),  # NULL status loses to the active row
    (D2, 4, 20, 200, "PJ", 10, "k2", T),
    (D3, 4, 20, 201, "pj ", 20, "k2", None),  # account moves, odd holder text
    (D2, 5, 30, 300, "PF", 10, "K3", T),  # only one snapshot: no row
    (D1, 5, 30, 300, "PF", 10, "k3", T),
    (D3, 5, 31, 301, "PF", 10, "k3", T),  # skips D2: compared with D1
]


def expected(rows):
    best = {}
    for r in rows:
        k = (r[6], r[0])
        rank = (r[5] is not None, r[5] or 0, r[7] is not None, r[7] or T, r[2], r[3])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (r[2], r[3]))
    out = []
    for key in sorted({k for k, _ in best}):
        snaps = sorted(s for k, s in best if k == key)
        for prev, cur in zip(snaps, snaps[1:]):
            a, b = best[(key, prev)][1], best[(key, cur)][1]
            if a != b:
                out.append((key, cur, a[0], a[1], b[0], b[1]))
    return sorted(out)


def test_owner_moves_match_a_plain_computation(spark):
    df = spark.createDataFrame(ROWS, PAYMENT_KEYS)
    got = sorted(tuple(r) for r in owner_moves(df).collect())
    assert got == expected(ROWS)
    assert len(got) == 3
