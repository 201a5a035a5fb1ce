"""Lookups against services that time out, refuse and break off.  All answers are made up for the tests."""

import pytest
from busdensity.plans import catalogue as jobs
from busdensity.plans import catalogue_sql as sql

from .conftest import data_dir
from .landed import  write_table
from .oracle import assert_same_rows

GOOD = '{"commonName": "High Street", "lat": 51.5, "lon": "-0.1"}'


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_stop_lookup_matches_sql(spark, scale):
    assert_same_rows(jobs.live_stop_lookup(spark, data_dir(scale)), data_dir(scale), sql.LIVE_STOP_LOOKUP_SQL)


def service(folder):
    """A service that notes every request in a file: B times out once, C is refused, then cut short, D never answers."""
    answers = {"A": [(200, GOOD)], "B": [None, (200, GOOD)], "C": [(429, "slow down"), (200, GOOD[:20]), (200, GOOD)], "D": [(503, None)] * 99}

    def fetch(stop):
        with open(f"{folder}/{stop}", "a+") as noted:
            noted.seek(0)
            asked = len(noted.read())
            noted.write("x")
        if answers[stop][asked] is None:
            raise TimeoutError("no answer after 30 seconds")
        return answers[stop][asked]

    return fetch


def requests_sent(folder, stops="ABCD"):
    return {s: len(open(f"{folder}/{s}").read()) for s in stops}
