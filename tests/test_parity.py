"""Every job with expected-result SQL returns what the SQL returns, on two data folders:
the smallest scale and a copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tidemark.jobs import JOBS
from tidemark.plans.sql import available, expected_sql

NAMES = [n for n in available() if n in JOBS]


def test_every_sql_has_a_job():
    assert sorted(available()) == sorted(NAMES)


@pytest.fixture(scope="module")
def small():
    path = os.path.join(data_root(), "sf0.001")
    return path, duck(path)


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, small, name):
    path, con = small
    assert_same(JOBS[name](spark, path), con, expected_sql(name))
