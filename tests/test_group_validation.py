from collections import defaultdict

import pytest

from assayline.operators.rules import load_rules
from assayline.plans.validation import RuleSuite
from assayline.queries.validation import validate_full_catalogue_by_tenant
from assayline.queries.warehouse import Warehouse


def test_per_tenant_results_match_standalone_validation(spark, small_tables):
    warehouse = Warehouse(spark, small_tables)
    results_by_tenant = defaultdict(dict)
    for row in validate_full_catalogue_by_tenant(spark, small_tables).collect():
        results_by_tenant[row.tenant_id][row.rule_id] = row
    redemptions = warehouse.table("redemptions")
    rules = warehouse.table("expectation_rules")
    row_counts = dict(redemptions.groupBy("tenant_id").count().collect())
    rule_count = sum(rule.copies for rule in load_rules(rules, "redemptions"))
    element_counts = {
        tenant: [row.element_count for row in results.values()]
        for tenant, results in results_by_tenant.items()
    }
    assert element_counts == {
        tenant: [row_count] * rule_count for tenant, row_count in row_counts.items()
    }

    largest_tenant = max(row_counts, key=row_counts.get)
    standalone_suite = RuleSuite(
        redemptions.filter(redemptions.tenant_id.eqNullSafe(largest_tenant)),
        rules,
        "redemptions",
        "redemption_id",
    )
    for expected in standalone_suite.evaluate().collect():
        row = results_by_tenant[largest_tenant].pop(expected.check_id)
        assert (row.outcome == "passed", row.unexpected_count) == (
            expected.success,
            expected.unexpected_count,
        )
        assert row.observed_number == pytest.approx(expected.observed_number)
    assert {row.outcome for row in results_by_tenant[largest_tenant].values()} == {
        "skipped"
    }
