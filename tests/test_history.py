"""The warehouse's history over the staged runs."""

import pytest

from marquee.plans import load

PKG = "marquee.plans.load"


def test_open_versions_are_the_rebuilt_fact(spark, sf0001, workdir):
    versions = load.fact_history(spark, sf0001)
    fact = load.rebuild_warehouse(spark, sf0001, workdir)
    columns = [c for c in versions.columns if c in fact.columns]
    now = versions.where("valid_to is null").select(*columns)
    assert sorted(map(str, now.collect())) == sorted(map(str, fact.select(*columns).collect()))
