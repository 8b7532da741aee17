"""Every job returns the stored result over the given tables. The results were computed apart from this library."""

import csv
from pathlib import Path

import pytest

from results import digest
from spendlens import jobs

with open(Path(__file__).with_name("expected_results.csv"), encoding="utf-8") as stored:
    EXPECTED = list(csv.DictReader(stored))


@pytest.mark.parametrize("expected", EXPECTED, ids=[f"{e['job']}-{e['folder']}" for e in EXPECTED])
def test_job_returns_the_stored_result(spark, data_root, expected):
    df = getattr(jobs, expected["job"])(spark, f"{data_root}/{expected['folder']}")
    rows = df.collect()
    assert (len(rows), digest(df.columns, rows)) == (int(expected["rows"]), expected["digest"])
