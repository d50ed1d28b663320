"""Every correction job equals its DuckDB statement on the small and the odd table folders."""

import os

import pytest

from clockfix.plans import jobs
from clockfix.plans.check_sql import STATEMENTS
from tests.oracle import diff, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folder, name):
    path, con = folder
    assert diff(getattr(jobs, name)(spark, path), con, STATEMENTS[name]) is None
