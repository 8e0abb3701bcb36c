"""Global ranks under any planner setting, and copies of a table onto itself."""

from __future__ import annotations

import pytest

from walletlake.operators.ranking import count_smaller


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_reused_shuffles(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = count_smaller(spark.range(0, 200_000).selectExpr("id * 7919 % 200000 AS v"), {"v": "rank"})
        assert ranked.where("rank != v").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
