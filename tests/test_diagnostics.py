import random
import statistics

import pytest

from assayline import Check
from assayline.operators import outliers
from assayline.operators.hierarchy import resolve_ancestry
from assayline.plans.cleaning import quarantine_rows
from assayline.queries.warehouse import REDEMPTION_CHECKS, UNIQUE_ID_CHECK, Warehouse
from tests.support import assert_rows, table


def test_quarantine_split_preserves_all_input_rows(
    spark, small_tables, tmp_path, as_if_large
):
    redemptions = Warehouse(spark, small_tables).table("redemptions")
    z_score_check = Check("expect_column_value_z_scores_to_be_less_than", "billed", 2)
    checks = REDEMPTION_CHECKS | UNIQUE_ID_CHECK | {"usual": z_score_check}
    for _ in range(2):
        accepted, quarantined = quarantine_rows(redemptions, checks, str(tmp_path))
    assert accepted.dtypes == redemptions.dtypes
    assert_rows(
        accepted.union(quarantined.select(*redemptions.columns)), redemptions.collect()
    )
    assert any("usual" in row.failed_checks for row in quarantined.collect())


def compute_trimmed_stats(values: list[float]) -> tuple:
    inliers, rounds = values, 0
    while len(set(inliers)) > 1:
        mean, stdev = statistics.fmean(inliers), statistics.stdev(inliers)
        trimmed = [value for value in inliers if abs(value - mean) < 3 * stdev]
        if len(trimmed) == len(inliers):
            break
        inliers, rounds = trimmed, rounds + 1
    stdev = statistics.stdev(inliers) if len(inliers) > 1 else None
    return (
        rounds,
        len(inliers),
        len(values) - len(inliers),
        statistics.fmean(inliers),
        stdev,
        min(inliers),
        max(inliers),
    )


@pytest.mark.parametrize("bins", [16, outliers._BINS])
def test_trim_outliers_matches_iterative_sigma_clipping(spark, monkeypatch, bins):
    monkeypatch.setattr(outliers, "_BINS", bins)
    rng = random.Random(8)
    groups = {
        "heavy": [rng.lognormvariate(3, 1) * rng.choice([1, 1, -1]) for _ in range(600)]
        + [1e15, -1e9],
        "far_from_zero": [1e6 + rng.gauss(0, 1) for _ in range(300)],
        "constant": [0.1] * 30,
        None: [5.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [("heavy", float("inf")), ("blank", None), ("blank", float("nan"))]
    actual = outliers.trim_outliers(
        table(spark, "currency string, amount double", rows), "amount", "currency"
    )
    assert_rows(
        actual,
        [(group, *compute_trimmed_stats(values)) for group, values in groups.items()],
    )


def test_ancestry_handles_long_chains_dangling_parents_and_cycles(spark, as_if_large):
    chain = [("n0", None), *((f"n{depth}", f"n{depth - 1}") for depth in range(1, 70))]
    edge_cases = [
        ("lost", "N0"),
        ("under", "lost"),
        ("under", "zz"),
        ("under", None),
        (None, "n0"),
    ]
    cyclic = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("into", "a")]
    expected = [(f"n{depth}", "rooted", "n0", depth) for depth in range(70)]
    expected += [("lost", "dangling", "N0", 1), ("under", "dangling", "N0", 2)]
    expected += [(node, "cyclic", None, None) for node, _ in cyclic]
    assert_rows(
        resolve_ancestry(
            table(spark, "id string, up string", chain + edge_cases + cyclic),
            "id",
            "up",
        ),
        expected,
    )
