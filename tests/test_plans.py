"""Plan checks: built-in expressions only, pushdown and pruning, bounded top-N, no pair explosions."""

from __future__ import annotations

import pytest

from tallyline.jobs import links as link_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_in_degree_shuffles_once(spark, sf0001):
    plan = plan_of(link_jobs.in_degree(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
