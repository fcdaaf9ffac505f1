"""Spending jobs against their reference SQL in DuckDB on the sample tables."""

import pytest

from daybook.plans import spending, spending_sql
from tests.conftest import assert_same_rows

CASES = [
    (spending.ledger_postings_ingest, spending_sql.LEDGER_POSTINGS_SQL),
    (spending.ledger_rejects, spending_sql.LEDGER_REJECTS_SQL),
    (spending.posting_calendar_columns, spending_sql.POSTING_CALENDAR_COLUMNS_SQL),
    (spending.spend_only, spending_sql.SPEND_ONLY_SQL),
    (spending.spend_without_home_or_loan, spending_sql.SPEND_WITHOUT_HOME_OR_LOAN_SQL),
    (spending.spend_in_category, spending_sql.SPEND_IN_CATEGORY_SQL),
    (spending.default_spend, spending_sql.DEFAULT_SPEND_SQL),
    (spending.spend_breakdown, spending_sql.SPEND_BREAKDOWN_SQL),
    (spending.spend_by_level, spending_sql.SPEND_BY_LEVEL_SQL),
    (spending.category_drilldown, spending_sql.CATEGORY_DRILLDOWN_SQL),
    (spending.spend_categories, spending_sql.SPEND_CATEGORIES_SQL),
    (spending.monthly_category_spend, spending_sql.MONTHLY_CATEGORY_SPEND_SQL),
    (spending.monthly_spend, spending_sql.MONTHLY_SPEND_SQL),
    (spending.weighted_burn, spending_sql.WEIGHTED_BURN_SQL),
    (spending.current_burn, spending_sql.CURRENT_BURN_SQL),
    (spending.runway_report, spending_sql.RUNWAY_REPORT_SQL),
    (spending.daily_spend_callouts, spending_sql.DAILY_SPEND_CALLOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, folder, job, sql):
    assert_same_rows(job(spark, folder), duck, sql)
