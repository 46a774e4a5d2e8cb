"""Sample a corpus to match target token shares for source, language and topic simultaneously.

Token counts are aggregated per cell, i.e. per combination of the three. Iterative proportional fitting, or raking
(Deming and Stephan, 1940), then rescales the cells' sampling rates to each dimension's targets in turn until all are
met. A document is sampled if the hash of its id falls below its cell's rate. Only the DataFrame API is used.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from waxtally.llm.expressions import WORD_PATTERN, empty_if_null
from waxtally.llm.side_tables import SideTable
from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.scratch import checkpoint, stage, stage_with_metrics

# A column meets its targets when the total absolute error of its values' shares is at most this.
TOLERANCE = 1e-3
SWEEPS_PER_JOB = 5
# Targets are treated as infeasible once a job ends with more than this fraction of the error it started with.
STALL_RATIO = 0.9
BISECTION_STEPS = 3


class TemperatureWeights(NamedTuple):
    """Target weights from observed token counts raised to `exponent`: 1 preserves the shares, 0 makes them uniform.

    Values with less than `rare_share` of the tokens are upweighted no more than a value with exactly that share.
    Otherwise the rarest value alone would limit the sample size.
    """

    exponent: float
    rare_share: float = 0.0


Targets = Mapping[str, Mapping[str, float] | TemperatureWeights]
TARGETS: Targets = {
    "source": TemperatureWeights(0.5, 0.02),
    "lang": TemperatureWeights(0.7, 0.02),
    "topic": TemperatureWeights(0.5, 0.02),
}


def count_word_tokens() -> Column:
    """Count the words in a row's `text`, plus one end-of-text token."""
    return (regexp_count(empty_if_null("text"), lit(WORD_PATTERN)) + 1).cast("bigint")


def text_if_missing_id() -> Column:
    """Return `text` if `doc_id` is null, else null. With precomputed token counts, `mix` needs no other text."""
    return when(isnull("doc_id"), empty_if_null("text"))


def mix(
    docs: DataFrame,
    targets: Targets = TARGETS,
    token_share: float | None = None,
    seed: int = 0,
    counted_in: str | None = None,
) -> DataFrame:
    """Add `n_tokens`, a calibrated sampling `probability`, `residuals` and a `sampled` flag to every row.

    Tokens are counted with `count_word_tokens`, unless `counted_in` names a column of precomputed counts, e.g. from a
    tokenizer. In that case no text is scanned, and counts that are null or less than 1 are treated as 1.

    `targets` maps each column to balance to the relative weights of its values. Unlisted values get zero weight, and
    values absent from the corpus are ignored. The sample aims for `token_share` of all tokens, by default the largest
    share that meets the targets. Sampling is without replacement, so a value with too few tokens for its target is
    included in full. For each target column, `residuals` holds the expected share of the row's value minus its target
    share. If the targets are infeasible, the residuals show the deviation and a warning is logged.

    Null values and null text are treated as empty strings. The random draw depends only on `seed` and `doc_id`, or on
    the text if the id is null, so it is the same across runs and for duplicate rows. Empty input returns no rows.
    Existing columns named like the four output columns are replaced; all others are preserved.
    """
    dimension_cols = {
        f"value_{i}": empty_if_null(col(name).cast("string"))
        for i, name in enumerate(targets)
    }
    n_tokens = (
        greatest(col(counted_in).cast("bigint"), lit(1))
        if counted_in
        else count_word_tokens()
    )
    cells_df = docs.groupBy(
        *(value.alias(name) for name, value in dimension_cols.items())
    ).agg(F.sum(n_tokens).alias("tokens"))
    rates_df = rake(
        SideTable.of(cells_df),
        dict(zip(dimension_cols, targets.values(), strict=True)),
        token_share,
    )
    residuals = struct(
        *(
            col(f"residual_{key}").alias(name)
            for key, name in zip(dimension_cols, targets, strict=True)
        )
    )
    rate_lookup_df = stage(
        rates_df.select(
            xxhash64(*dimension_cols).alias("cell"),
            "probability",
            residuals.alias("residuals"),
        )
    )

    def add_join_key(rows: DataFrame) -> DataFrame:
        passthrough_cols = rows.drop(
            "n_tokens", "probability", "residuals", "sampled"
        ).columns
        row = struct(*(f"`{name}`" for name in passthrough_cols))
        return rows.select(row, n_tokens, xxhash64(*dimension_cols.values())).toDF(
            "row", "n_tokens", "cell"
        )

    joined_df = lookup_join(
        add_join_key(docs),
        rate_lookup_df,
        "cell",
        "left",
        probe=add_join_key(sample_for_skew(docs)),
    )
    sampling_hash = xxhash64(lit(f"mix {seed}"), "doc_id", text_if_missing_id())
    is_sampled = shiftrightunsigned(sampling_hash, 11) / 2.0**53 < col("probability")
    return joined_df.select("row.*", "probability", "residuals", "n_tokens").withColumn(
        "sampled", is_sampled
    )


def rake(
    cells: SideTable, targets: Targets, token_share: float | None = None
) -> DataFrame:
    """Given `tokens` per cell, compute each cell's `probability` and a `residual_<column>` for each target column.

    Without `token_share`, the token budget starts at the point where the first value is exhausted. If that budget
    cannot meet all targets, bisection searches for the largest one that can, down to half of it. Targets that need an
    even smaller budget are effectively contradictory and would discard too much of the corpus, so the initial budget
    is kept and the last column's targets take priority.
    """
    problem = _RakingProblem(cells, targets)
    result = problem.fitted(
        problem.most if token_share is None else token_share * problem.tokens
    )
    if (
        token_share is None
        and result.gap > TOLERANCE
        and (half_budget_result := problem.fitted(problem.most / 2)).gap <= TOLERANCE
    ):
        result, upper_bound = half_budget_result, problem.most
        for _ in range(BISECTION_STEPS):
            candidate = problem.fitted((result.budget + upper_bound) / 2)
            result, upper_bound = (
                (candidate, upper_bound)
                if candidate.gap <= TOLERANCE
                else (result, candidate.budget)
            )
    if result.gap > TOLERANCE:
        logging.getLogger(__name__).warning(
            "The mixture misses its targets by %.1f%% of its tokens", 100 * result.gap
        )

    residuals = {
        f"residual_{name}": col(f"got_{name}") / result.tokens - col(f"share_{name}")
        for name in targets
    }
    return result.rows.withColumns(residuals).select(
        *targets, "tokens", "probability", *residuals
    )


class _RakingResult(NamedTuple):
    """Cells fitted to a `budget`, their expected `tokens`, and the largest column error relative to budget (`gap`)."""

    rows: DataFrame
    budget: float
    tokens: float
    gap: float


class _RakingProblem:
    """Cells with target shares. `tokens` is the corpus total; `most` is the budget at which a value first runs out."""

    def __init__(self, cells: SideTable, targets: Targets):
        self._is_short = cells.is_short
        self._names = list(targets)
        rows = cells.rows
        tokens = col("tokens")
        marginal_tokens = col("whole")
        self.tokens = rows.agg(F.sum(tokens)).first()[0] or 0
        for name, target in targets.items():
            weight = _target_weight(target, col(name), marginal_tokens, self.tokens)
            weight_cols = {
                f"share_{name}": weight,
                f"part_{name}": tokens / marginal_tokens,
            }
            rows = self._with_sums(rows, name, whole=tokens).withColumns(weight_cols)

        metric_exprs = {}
        for name in targets:
            weight = col(f"share_{name}")
            cell_fraction = col(f"part_{name}")
            metric_exprs |= {
                name: F.sum(weight * cell_fraction),
                f"most_{name}": F.min(try_divide(tokens / cell_fraction, weight)),
            }
        rows, metrics = stage_with_metrics(rows, **metric_exprs)
        shares = {
            f"share_{name}": col(f"share_{name}") / (metrics[name] or 1)
            for name in targets
        }
        self._rows = rows.withColumns(shares)
        self.most = min(
            (metrics[f"most_{name}"] or 0) * (metrics[name] or 0) for name in targets
        )

    def fitted(self, budget: float) -> _RakingResult:
        """Fit the rates to `budget` until they converge or stall. A cell's probability is its rate, capped at 1."""
        rate = col("rate")
        current_total = col("got")
        probability = least("rate", lit(1.0))
        rows = self._rows.withColumn("rate", lit(budget / (self.tokens or 1)))
        error = float("inf")
        expected_tokens = col("tokens") * probability
        target_totals = {name: budget * col(f"share_{name}") for name in self._names}
        while True:
            for name, target_total in [*target_totals.items()] * SWEEPS_PER_JOB:
                # Only cells that are not yet fully sampled (rate < 1) can cover a shortfall.
                step = try_divide(
                    target_total - current_total,
                    when(target_total > current_total, col("free")).otherwise(
                        current_total
                    ),
                )
                rows = self._with_sums(
                    rows,
                    name,
                    got=expected_tokens,
                    free=when(rate < 1, expected_tokens),
                )
                rows = rows.withColumn(
                    "rate", least(rate * (1 + coalesce(step, lit(0))), lit(1e9))
                )
            for name in target_totals:
                rows = self._with_sums(rows, name, **{f"got_{name}": expected_tokens})
            error_exprs = {
                name: F.sum(
                    F.abs(col(f"got_{name}") - target_totals[name])
                    * col(f"part_{name}")
                )
                for name in target_totals
            }
            rows = rows.withColumn("probability", F.round(probability, 12))
            rows, metrics = stage_with_metrics(
                rows, tokens=F.sum(expected_tokens), **error_exprs
            )
            previous_error = error
            error = max(metrics[name] or 0 for name in error_exprs) / (budget or 1)
            if error <= TOLERANCE or error > STALL_RATIO * previous_error:
                return _RakingResult(rows, budget, metrics["tokens"] or 1, error)

    def _with_sums(
        self, rows: DataFrame, name: str, /, **measures: Column
    ) -> DataFrame:
        """Add each measure's marginal total: its sum over all cells with the same value in column `name`."""
        if self._is_short:
            window = Window.partitionBy(name)
            return rows.coalesce(1).withColumns(
                {key: F.sum(expr).over(window) for key, expr in measures.items()}
            )
        rows = checkpoint(rows.drop(*measures))
        sums_df = rows.groupBy(name).agg(
            *(F.sum(expr).alias(key) for key, expr in measures.items())
        )
        return lookup_join(rows, stage(sums_df), name)


def _target_weight(
    target: Mapping[str, float] | TemperatureWeights,
    value: Column,
    tokens: Column,
    total_tokens: int,
) -> Column:
    if isinstance(target, TemperatureWeights):
        return tokens * F.pow(
            greatest(tokens, lit(target.rare_share * total_tokens)),
            target.exponent - 1.0,
        )
    if not target or min(target.values()) < 0:
        raise ValueError("Give at least one target weight, and no negative one")
    weights = map_from_arrays(
        lit(list(map(str, target))), lit(list(map(float, target.values())))
    )
    return coalesce(try_element_at(weights, value), lit(0.0))
