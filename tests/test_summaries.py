"""The report from daily summaries equals the report from gold, refreshed once or after each load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tremor.operators import filters
from tremor.operators.report import country_severity_summary
from tremor.plans.workspace import Workspace
from tremor.streaming import jobs


def answer(df) -> dict:
    return {(r["country_code"], r["sig_class"]): (r["number_of_eq"], r["strongest_eq"]) for r in df.collect()}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_summaries_equal_gold(spark, data_dir, scratch, table_set):
    folder = os.path.join(data_dir, table_set)
    found = jobs.report_summary_refresh(spark, folder, store_root=scratch)
    lake = Workspace(spark, folder, scratch)
    recent = lambda: filters.filter_time_range(lake.table("gold_events"), filters.REPORT_START)
    assert answer(found) == answer(country_severity_summary(recent()))
    exact = {(r[0], r[1]): r[2] for r in recent().groupBy("country_code", "sig_class").agg(F.countDistinct("id")).collect()}
    assert all(abs(r["approx_ids"] - exact[r["country_code"], r["sig_class"]]) <= 0.05 * exact[r["country_code"], r["sig_class"]] for r in found.collect())

    more = lake.table("gold_events").where("time IS NOT NULL").limit(5).withColumn("mag", F.lit(11.0))
    for step in range(3):  # the first two loads are summed up together
        lake.append("gold_events", more)
        if step:
            jobs.refresh_summaries(lake)
    assert answer(jobs.report_from_summaries(lake)) == answer(country_severity_summary(recent()))
    lake.adopt("gold_events")  # a rewrite: summaries begin anew
    lake.store.replace("gold_events", lake.table("gold_events").where("mag < 11"))
    jobs.refresh_summaries(lake)
    assert answer(jobs.report_from_summaries(lake)) == answer(country_severity_summary(recent()))
    assert "gold_events" not in jobs.report_from_summaries(lake)._jdf.queryExecution().executedPlan().toString()
