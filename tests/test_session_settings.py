"""Results do not depend on ANSI mode, which sessions set either way."""

from __future__ import annotations

from collections import Counter

from spendlake.config import DEFAULT_LOAD_TS
from spendlake.operators import ranking, reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.sources.bronze import bronze_rows
from spendlake.sources.raw import read_raw


def _results(spark, folder):
    silver = clean_expenses(bronze_rows(read_raw(spark, folder), DEFAULT_LOAD_TS))
    out = {}
    for name, df in {
        "silver": silver,
        "combined": reports.combined_report(silver),
        "json": reports.monthly_spend_json(silver),
        "overall_rank": ranking.category_rank_overall(spend.spend_by_category_overall(silver)),
    }.items():
        out[name] = Counter(tuple(r) for r in df.collect())
    return out


def test_same_results_with_ansi_on_and_off(spark, odd_dir):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = _results(spark, odd_dir)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = _results(spark, odd_dir)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert on == off
