"""DuckDB SQL of the queries whose result plain SQL can state, gathered from beside their code.

Each statement reads the landed tables as views named after them.
"""

from fundlake.operators.income import (
    DUPLICATE_STATEMENT_LINES_SQL, INCOME_HISTORY_BACKFILL_SQL, NET_INCOME_BY_YEAR_SQL, RESTATED_STATEMENTS_SQL,
    SCALED_STATEMENT_LINES_SQL,
)
from fundlake.operators.graph import ALIAS_CLOSURE_SQL, ISSUER_COMPONENTS_SQL
from fundlake.operators.capital import CAPITAL_ANOMALIES_SQL, CAPITAL_BY_YEAR_SQL, COMPANY_CURRENCY_SCALE_SQL, SHARE_CAPITAL_SQL
from fundlake.operators.statements import PRIOR_YEAR_RESTATEMENTS_SQL, REVENUE_BY_YEAR_SQL, STATEMENT_ROLLUP_CHECK_SQL
from fundlake.operators.listings import LISTING_CHANGES_SQL, MERGED_LISTINGS_SQL, TICKER_ALIAS_OUTCOMES_SQL
from fundlake.functions.text import TEXT_FOLDING_SQL
from fundlake.sources.archives import ARCHIVE_MEMBER_CHOICE_SQL
from fundlake.sources.feeds import FEED_NAMES_SQL
from fundlake.sources.registry import REGISTRY_DUPLICATES_SQL, REGISTRY_NAMES_SQL
from fundlake.operators.analytics import EARNINGS_GROWTH_5Y_SQL, INCOME_YOY_CHANGE_SQL, LATE_PAGES_SQL

REFERENCE_SQL = {
    "archive_member_choice": ARCHIVE_MEMBER_CHOICE_SQL,
    "merged_listings": MERGED_LISTINGS_SQL,
    "listing_changes": LISTING_CHANGES_SQL,
    "ticker_alias_outcomes": TICKER_ALIAS_OUTCOMES_SQL,
    "alias_closure": ALIAS_CLOSURE_SQL,
    "issuer_components": ISSUER_COMPONENTS_SQL,
    "registry_names": REGISTRY_NAMES_SQL,
    "registry_duplicates": REGISTRY_DUPLICATES_SQL,
    "feed_names": FEED_NAMES_SQL,
    "late_pages": LATE_PAGES_SQL,
    "text_folding": TEXT_FOLDING_SQL,
    "scaled_statement_lines": SCALED_STATEMENT_LINES_SQL,
    "net_income_by_year": NET_INCOME_BY_YEAR_SQL,
    "income_history_backfill": INCOME_HISTORY_BACKFILL_SQL,
    "restated_statements": RESTATED_STATEMENTS_SQL,
    "revenue_by_year": REVENUE_BY_YEAR_SQL,
    "prior_year_restatements": PRIOR_YEAR_RESTATEMENTS_SQL,
    "statement_rollup_check": STATEMENT_ROLLUP_CHECK_SQL,
    "duplicate_statement_lines": DUPLICATE_STATEMENT_LINES_SQL,
    "income_yoy_change": INCOME_YOY_CHANGE_SQL,
    "earnings_growth_5y": EARNINGS_GROWTH_5Y_SQL,
    "company_currency_scale": COMPANY_CURRENCY_SCALE_SQL,
    "share_capital": SHARE_CAPITAL_SQL,
    "capital_by_year": CAPITAL_BY_YEAR_SQL,
    "capital_anomalies": CAPITAL_ANOMALIES_SQL,
}
