"""Cell-level comparison of source documents with the rows of a target table.

Both sides are projected to ``object_id`` and ``texts``, the mapped values as strings. A document and a row form a
pair when their join keys match exactly. Unmatched keys are reported by :func:`find_missing_and_duplicate_keys`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.errors import InvalidMappingsError
from assayline.functions.expressions import column_named, sum_or_zero
from assayline.functions.text import (
    NULL_LIKE,
    normalize_text,
    format_as_text,
    values_equivalent,
)
from assayline.operators.documents import extract_document_fields, parse_export
from assayline.operators.lookup import LookupTable
from assayline.operators.mappings import ColumnMapping
from assayline.session import materialize

JOIN_KEY = "object_id"
CELL_KEY = [JOIN_KEY, "column_difference"]
DIFFERENCE_COLUMNS = [JOIN_KEY, "value_source", "value_target", "column_difference"]
AGREEMENT_CLASSES = ["identical", "same_normalized", "both_null_like", "different"]

# Keys with more pairs than this are treated as skewed. Up to this limit, a join emits at most 16 pairs per input row.
_MAX_PAIRS_PER_KEY = 1024
# Number of distinct values per side that one task compares for a skewed cell.
_TILE_SIDE = 4096


def column_as_string(target_df: DataFrame, name: str) -> Column:
    """Return a target column formatted as a string, resolving its name case-insensitively."""
    field = next(
        (field for field in target_df.schema if field.name.lower() == name.lower()),
        None,
    )
    if field is None:
        raise InvalidMappingsError(f"the copy has no column {name}")
    return format_as_text(column_named(field.name), field.dataType)


def stringify_rows(
    target_df: DataFrame, columns: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Project the target table to ``object_id``, the string array ``texts`` and any extra columns in ``keep``."""
    texts = F.array(*(column_as_string(target_df, name) for name in columns))
    return target_df.select(
        column_as_string(target_df, JOIN_KEY).alias(JOIN_KEY),
        texts.alias("texts"),
        *keep,
    )


class Comparison:
    """Compares source documents with target rows. Each side is read twice, so parse and store the documents first.

    The first pass shuffles only keys and 64-bit hashes, and marks a key as settled if all its documents and rows match.
    Only mismatched keys are compared cell by cell; as long as they are few, values of other rows are never shuffled.

    Skewed keys, such as a missing id shared by a third of the rows, are not joined row by row. Each of their cells
    is pre-aggregated into distinct values and counts.
    """

    def __init__(self, documents: DataFrame, rows: DataFrame, columns: Sequence[str]):
        self.documents = documents.select(JOIN_KEY, "texts")
        self.rows = rows.select(JOIN_KEY, "texts")
        self._digests = [_digests(documents), _digests(rows)]
        self.columns = list(columns)

    @classmethod
    def of(
        cls, export_df: DataFrame, target_df: DataFrame, mapping: ColumnMapping
    ) -> "Comparison":
        """Build a comparison from raw export lines and a target table."""
        rows = stringify_rows(target_df, mapping.columns)
        return cls(
            parse_export(export_df, mapping.fields).documents, rows, mapping.columns
        )

    def differences(self) -> DataFrame:
        """Return each distinct key, column, source value and target value where the values are not equivalent."""
        paired_cells_df, skewed_counts_df = self._unsettled(self._paired_keys())
        is_different = ~values_equivalent(F.col("value_source"), F.col("value_target"))
        differences_df = (
            paired_cells_df.filter(is_different).select(*DIFFERENCE_COLUMNS).distinct()
        )
        if skewed_counts_df is None:
            return differences_df
        return differences_df.union(
            _cross_join_cell_values(skewed_counts_df)
            .filter(is_different)
            .select(*DIFFERENCE_COLUMNS)
        )

    def agreement(self) -> DataFrame:
        """Return rows of key, column and a count per agreement class. A cell's counts sum to its number of pairs."""
        keys_df = materialize(self._paired_keys())
        paired_cells_df, skewed_counts_df = self._unsettled(keys_df)
        source = F.col("value_source")
        target = F.col("value_target")
        agreement_class = (
            F.when(source == target, "identical")
            .when(normalize_text(source) == normalize_text(target), "same_normalized")
            .when(values_equivalent(source, target), "both_null_like")
            .otherwise("different")
        )
        classified_df = paired_cells_df.select(
            *CELL_KEY, agreement_class.alias("class"), F.lit(1).alias("pairs")
        )
        hash_matched_df = keys_df.filter("is_settled").select(
            JOIN_KEY,
            F.explode(F.lit(self.columns)),
            F.lit("identical"),
            F.col("pairs").cast("bigint"),
        )
        counts = [
            F.when(F.col("class") == name, F.col("pairs")).otherwise(0).alias(name)
            for name in AGREEMENT_CLASSES
        ]
        agreement_df = classified_df.union(hash_matched_df).select(*CELL_KEY, *counts)
        return (
            agreement_df
            if skewed_counts_df is None
            else agreement_df.union(_count_agreement(skewed_counts_df))
        )

    def differing_columns(self) -> DataFrame:
        """Return one row per key present on both sides, with the mapped columns that differ in any of its pairs."""
        is_different = F.col("different") > 0
        # Always keep one cell per key so that keys without differences still appear in the output.
        cells_df = self.agreement().filter(
            is_different | (F.col("column_difference") == self.columns[0])
        )
        return cells_df.groupBy(JOIN_KEY).agg(
            F.collect_set(F.when(is_different, F.col("column_difference"))).alias(
                "differing"
            )
        )

    def cells(self, df: DataFrame) -> DataFrame:
        """Unpivot the source or target to one row per cell, with its key, column name and ``text``."""
        return self._by_column(df, F.col("texts").alias("text"))

    def _by_column(self, df: DataFrame, *arrays: Column) -> DataFrame:
        return df.select(
            JOIN_KEY,
            F.inline(
                F.arrays_zip(F.lit(self.columns).alias("column_difference"), *arrays)
            ),
        )

    def _paired_keys(self) -> DataFrame:
        """Return keys present on both sides, with their ``pairs`` count and ``is_settled`` (all hashes match)."""
        keys_df = _count_source_and_target(
            *self._digests,
            [JOIN_KEY],
            (F.min("digest") == F.max("digest")).alias("is_settled"),
        )
        # Use decimals: the pair count overflows a bigint if a key has billions of rows on both sides.
        pair_count = F.col("source_count").cast("decimal(18,0)") * F.col(
            "target_count"
        ).cast("decimal(18,0)")
        return keys_df.filter("source_count > 0 AND target_count > 0").select(
            JOIN_KEY, pair_count.alias("pairs"), "is_settled"
        )

    def _unsettled(self, keys_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split hash mismatches into paired cells for non-skewed keys and value counts for skewed keys, if any."""
        is_skewed = F.col("pairs") > _MAX_PAIRS_PER_KEY
        mismatched_keys = LookupTable(
            keys_df.filter("NOT is_settled").select(JOIN_KEY, "pairs"),
            [JOIN_KEY],
            crowded=F.count_if(is_skewed),
        )
        source_df = mismatched_keys.join(self.documents)
        target_df = mismatched_keys.join(self.rows)

        def select_non_skewed(df: DataFrame, alias: str) -> DataFrame:
            return df.filter(~is_skewed).select(JOIN_KEY, F.col("texts").alias(alias))

        pairs_df = select_non_skewed(source_df, "value_source").join(
            select_non_skewed(target_df, "value_target"), JOIN_KEY
        )
        paired_cells_df = self._by_column(
            pairs_df, F.col("value_source"), F.col("value_target")
        )
        if not mismatched_keys.measures["crowded"]:
            return paired_cells_df, None
        skewed_cell_dfs = (
            self.cells(df.filter(is_skewed)) for df in (source_df, target_df)
        )
        return paired_cells_df, _count_source_and_target(
            *skewed_cell_dfs, [*CELL_KEY, "text"]
        )


def find_missing_and_duplicate_keys(
    export_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return keys that are missing or duplicated on either side, which a cell-level comparison does not report."""
    source_keys_df = extract_document_fields(export_df, []).select(JOIN_KEY).dropna()
    source_count = F.col("source_count")
    target_count = F.col("target_count")
    status = (
        F.when(target_count == 0, "missing_in_target")
        .when(source_count == 0, "missing_in_source")
        .otherwise("repeated")
    )
    counts_df = _count_source_and_target(
        source_keys_df,
        target_df.select(column_as_string(target_df, JOIN_KEY).alias(JOIN_KEY)),
        [JOIN_KEY],
    )
    return counts_df.filter((source_count != 1) | (target_count != 1)).withColumn(
        "status", status
    )


def _digests(df: DataFrame) -> DataFrame:
    """Return each row's key and a hash of its ``texts``. Reuse a stored ``digest``, if any, to avoid reading them."""
    return df.select(
        JOIN_KEY,
        "digest" if "digest" in df.columns else F.xxhash64("texts").alias("digest"),
    )


def _count_source_and_target(
    documents: DataFrame,
    rows: DataFrame,
    group_keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Count documents (``source_count``) and rows (``target_count``) per group, along with any extra aggregates."""
    combined_df = documents.withColumn("is_source", F.lit(True)).unionByName(
        rows.withColumn("is_source", F.lit(False))
    )
    is_source = F.col("is_source")
    return combined_df.groupBy(*group_keys).agg(
        F.count_if(is_source).alias("source_count"),
        F.count_if(~is_source).alias("target_count"),
        *extra_aggs,
    )


def _cross_join_cell_values(value_counts_df: DataFrame) -> DataFrame:
    """Cross join the distinct source and target values of each cell, as the difference log requires.

    The join is salted on both sides to split each cell's combinations into tiles, at most one tile's worth per task.
    """
    value_counts_df = materialize(value_counts_df)
    sides = ("source", "target")
    band_counts = [
        F.ceil(F.count_if(F.col(f"{side}_count") > 0) / _TILE_SIDE).alias(
            f"{side}_bands"
        )
        for side in sides
    ]
    band_lookup = LookupTable(
        value_counts_df.groupBy(*CELL_KEY)
        .agg(*band_counts)
        .filter("source_bands > 0 AND target_bands > 0"),
        CELL_KEY,
    )
    banded_df = band_lookup.join(value_counts_df)

    def salt_values(side: str, other_side: str) -> DataFrame:
        return banded_df.filter(F.col(f"{side}_count") > 0).select(
            *CELL_KEY,
            F.col("text").alias(f"value_{side}"),
            F.pmod(F.xxhash64("text"), f"{side}_bands").alias(f"{side}_band"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_bands") - 1)).alias(
                f"{other_side}_band"
            ),
        )

    return salt_values(*sides).join(
        salt_values(*reversed(sides)), [*CELL_KEY, "source_band", "target_band"]
    )


def _count_agreement(value_counts_df: DataFrame) -> DataFrame:
    """Compute agreement counts per cell without a join, by multiplying each value group's source and target counts."""
    pair_count = F.col("source_count") * F.col("target_count")
    normalized = normalize_text(F.col("text"))

    def aggregate_counts(
        df: DataFrame,
        group_cols: list[Column],
        pair_count_alias: str,
        extra_sum_cols: list[str],
    ) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("source_count", "target_count", *extra_sum_cols)
        ]
        return df.groupBy(*CELL_KEY, *group_cols).agg(
            sum_or_zero(pair_count).alias(pair_count_alias), *sums
        )

    normalized_df = aggregate_counts(
        value_counts_df, [normalized.alias("text")], "identical", []
    )
    canonical = F.when(F.col("text").isin(*NULL_LIKE), "").otherwise(F.col("text"))
    canonical_df = aggregate_counts(
        normalized_df, [canonical.alias("text")], "alike", ["identical"]
    )
    return aggregate_counts(
        canonical_df, [], "equivalent", ["identical", "alike"]
    ).select(
        *CELL_KEY,
        "identical",
        (F.col("alike") - F.col("identical")).alias("same_normalized"),
        (F.col("equivalent") - F.col("alike")).alias("both_null_like"),
        (pair_count - F.col("equivalent")).alias("different"),
    )
