"""Exact cross-sectional ranks, z-scores and buckets for each date.

A time series is bounded by the calendar, but a cross-section grows with the number of instruments, so its size is
checked first. Cross-sections that fit in one task are ranked with a window function in a single shuffle. Larger ones
are range-sorted across all tasks, with totals computed by aggregations and joins. Both plans give the same results.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.ordering import number_rows
from barloom.operators.panels import drop_incomplete
from barloom.operators.sizing import broadcast_if_small, groups_fit_single_task
from barloom.workspace import checkpoint

QUINTILES = 5

# A percentile within this tolerance of a band edge is treated as equal to the edge.
EDGE_TOLERANCE = 1e-12


@dataclasses.dataclass(frozen=True)
class CrossSections:
    """Ranked rows, grouped into cross-sections by the ``by`` columns.

    In addition to ``signal_rank``, each row has ``n_ranked`` (the size of its cross-section), ``n_below`` (the number
    of smaller values in it) and ``n_tied`` (the number of equal values, including its own).
    """

    rows: DataFrame
    by: tuple[str, ...]
    is_wide: bool

    def with_columns(self, **columns: Column) -> "CrossSections":
        """Add columns computed from row-level expressions."""
        return dataclasses.replace(self, rows=self.rows.withColumns(columns))

    def with_totals(self, **aggregates: Column) -> "CrossSections":
        """Add aggregates computed over each row's cross-section."""
        if self.is_wide:
            totals = self.rows.groupBy(*self.by).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            return dataclasses.replace(
                self, rows=_join_group_totals(self.rows, totals, self.by)
            )
        window = Window.partitionBy(*self.by)
        return self.with_columns(
            **{name: agg.over(window) for name, agg in aggregates.items()}
        )

    def where(self, condition: Column) -> "CrossSections":
        """Filter entire cross-sections using a condition on the ``by`` columns."""
        return dataclasses.replace(self, rows=self.rows.where(condition))

    def without(self, *names: str) -> "CrossSections":
        """Drop columns."""
        return dataclasses.replace(self, rows=self.rows.drop(*names))


def rank_cross_sections(
    df: DataFrame, value_col: str, by: Sequence[str] = ("trade_date",)
) -> CrossSections:
    """Rank ``value_col`` in ascending order within each cross-section, starting at 1.

    Ties get their average rank, and rows with a null value are dropped.
    """
    non_null = checkpoint(drop_incomplete(df, [value_col]))
    is_wide = not groups_fit_single_task(non_null, by)
    ranked = (
        checkpoint(_rank_by_sort(non_null, value_col, by))
        if is_wide
        else _rank_by_window(non_null, value_col, by)
    )
    return CrossSections(ranked, tuple(by), is_wide).with_columns(
        signal_rank=F.expr("n_below + (n_tied + 1) / 2")
    )


def _rank_by_window(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_below = (F.rank().over(window) - 1).cast("bigint")
    return df.withColumns(
        {
            "n_ranked": F.count("*").over(full_window),
            "n_below": n_below,
            "n_tied": F.count("*").over(window) - n_below,
        }
    )


def _rank_by_sort(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    # The row id tiebreaker lets a large tie span many tasks. It is deterministic because the input is checkpointed.
    with_row_id = df.withColumn("_row", F.monotonically_increasing_id())
    numbered = number_rows(with_row_id, [*by, value_col, "_row"], "_position")
    section_stats = numbered.groupBy(*by).agg(
        F.min("_position").alias("_section_start"), F.count("*").alias("n_ranked")
    )
    ties = (
        numbered.groupBy(*by, value_col)
        .agg(F.min("_position").alias("_tie_start"), F.count("*").alias("_tie_size"))
        .where("_tie_size > 1")
    )
    return _join_group_totals(
        _join_group_totals(numbered, ties, [*by, value_col]), section_stats, by
    ).select(
        *df.columns,
        "n_ranked",
        (F.coalesce("_tie_start", "_position") - F.col("_section_start")).alias(
            "n_below"
        ),
        F.coalesce("_tie_size", F.lit(1)).alias("n_tied"),
    )


def _join_group_totals(
    df: DataFrame, totals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join per-group ``totals`` to ``df`` using null-safe equality on the join keys."""
    aliases = {key: f"_of_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in join_keys]
    return df.join(
        broadcast_if_small(totals.withColumnsRenamed(aliases)), conditions, "left"
    ).drop(*aliases.values())


def centred_rank() -> Column:
    """Return the rank minus the mean rank of its cross-section."""
    return F.expr("signal_rank - (n_ranked + 1) / 2")


def with_percentile(sections: CrossSections) -> CrossSections:
    """Add ``pct_rank``, the rank divided by the cross-section size, in (0, 1]."""
    return sections.with_columns(pct_rank=F.expr("signal_rank / n_ranked"))


def with_zscore(sections: CrossSections) -> CrossSections:
    """Add ``z``, the z-score of the rank. It is null if the cross-section has a single row or all rows are tied."""
    centred = centred_rank()
    stddev = F.sqrt(F.try_divide("_squares", F.col("n_ranked") - 1))
    return (
        sections.with_totals(_squares=F.sum(centred * centred))
        .with_columns(z=F.try_divide(centred, stddev))
        .without("_squares")
    )


def with_quantiles(
    sections: CrossSections, n_buckets: int = QUINTILES, output_col: str = "quintile"
) -> CrossSections:
    """Add the 1-based quantile bucket. Buckets are right-closed, with edges at interpolated quantiles of the ranks.

    Edge k is at position ``k * (n - 1) / n_buckets`` in the sorted ranks, and is below a rank exactly when that rank
    first occurs after this position. Buckets can therefore be assigned with integer arithmetic, without computing
    the edges. A tie that spans two edge positions produces duplicate edges, so its whole cross-section gets null.
    """
    if n_buckets < 2:
        raise ValueError("Quantiles need at least two buckets")
    # Positions are multiplied by the number of buckets, which puts edge k at k * spacing.
    spacing = "nullif(n_ranked - 1, 0)"
    edges_below = f"(({n_buckets} * n_below + {spacing} - 1) div {spacing})"
    spans_two_edges = (
        f"({edges_below} + 1) * {spacing} <= {n_buckets} * (n_below + n_tied - 1)"
    )
    bucket = F.expr(
        f"CASE WHEN NOT _edges_coincide THEN int(greatest({edges_below}, 1)) END"
    )
    return (
        sections.with_totals(
            _edges_coincide=F.bool_or(F.expr(f"n_ranked = 1 OR {spans_two_edges}"))
        )
        .with_columns(**{output_col: bucket})
        .without("_edges_coincide")
    )


def with_bands(sections: CrossSections, n_bands: int = QUINTILES) -> CrossSections:
    """Add ``pct_rank`` and a 0-based ``band``, using equal-width, right-closed bins of the global percentile range."""
    if n_bands < 2:
        raise ValueError("Percentiles need at least two bands")
    sections = with_percentile(sections)
    min_pct, max_pct = sections.rows.agg(F.min("pct_rank"), F.max("pct_rank")).first()
    if min_pct == max_pct:
        return sections.with_columns(band=F.lit((n_bands - 1) // 2))
    edges = [min_pct + k * (max_pct - min_pct) / n_bands for k in range(1, n_bands)]
    return sections.with_columns(
        band=sum(
            (F.col("pct_rank") - edge > EDGE_TOLERANCE).cast("int") for edge in edges
        )
    )


def approximate_quantile_edges(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = ("trade_date",),
    n_buckets: int = QUINTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each cross-section's inner quantile edges from a mergeable sketch, with rank error ``1 / accuracy``."""
    edges = F.percentile_approx(
        value_col, [k / n_buckets for k in range(1, n_buckets)], accuracy
    )
    return (
        drop_incomplete(df, [value_col])
        .groupBy(*by)
        .agg(F.count("*").alias("n"), edges.alias("edges"))
        .select(*by, "n", F.posexplode("edges").alias("position", "edge"))
        .select(*by, (F.col("position") + 1).alias("edge_no"), "n", "edge")
    )
