"""Similar names against the statement, and odd spellings made up for the test."""

from __future__ import annotations

import re

from compare import assert_same_rows, duck_connect
from walletlake.operators import profile as P
from walletlake.operators.enrich import enrich_transactions
from walletlake.sources.tables import read_profile_inputs


def test_profile_changes_match_the_statement(spark, sf_small):
    con = duck_connect(sf_small, ["rw_transaction_data", "products", "product_category_map"])
    enriched = enrich_transactions(*read_profile_inputs(spark, sf_small))
    assert_same_rows(P.profile_change(enriched), con, P.PROFILE_MONTH_CHANGE_SQL)
    assert P.profile_change(enriched.where("last_modified_date IS NULL")).count() == 0
