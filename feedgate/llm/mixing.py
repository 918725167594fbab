"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Targets are specified per column, but the columns are correlated: downsampling a source also downsamples its
languages. Iterative proportional fitting (raking) finds a factor for every *level* (distinct value) of every column
such that sampling each document with the product of its factors satisfies all targets jointly.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm import text
from feedgate.llm.draws import uniform
from feedgate.llm.tasks import annotate
from feedgate.operators.joins import adaptive_left_join, lookup_join
from feedgate.runtime import run_with_metrics, written

_MAX_SWEEPS, _TOLERANCE = 500, 1e-9

# Up to _COLLECTED_CELLS cells are raked on the driver; above that, raking is distributed. Up to _INLINE_LEVELS factors
# per column are inlined in the plan as literals; above that, they are joined. Neither threshold affects the result.
_COLLECTED_CELLS, _INLINE_LEVELS = 500_000, 128


@dataclass(frozen=True)
class TemperatureWeights:
    """Weight each level by its token count raised to ``power``: 1 keeps the corpus distribution, 0 makes it uniform."""

    power: float


# Relative weights of a column's levels. Levels missing from a mapping get zero weight.
Target = Mapping[str | None, float] | TemperatureWeights


def add_topic_and_token_count(
    docs: DataFrame, topics: Mapping[str, Sequence[str]], otherwise: str = "general"
) -> DataFrame:
    """Derive ``topic`` and ``n_tokens`` from the full ``text``, for a corpus that has neither column.

    The topic is the first one with a case-sensitive keyword match. Word count is used as a proxy for token count.
    """
    topic_names = pa.array([*topics, otherwise])
    patterns = ["|".join(map(re.escape, keywords)) for keywords in topics.values()]

    def annotate_batch(texts: pa.Array) -> list:
        matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in patterns
        ]
        return [
            topic_names.take(np.argmax([*matches, np.ones(len(texts), bool)], axis=0)),
            text.word_counts(texts),
        ]

    return annotate(docs, annotate_batch, "topic STRING, n_tokens BIGINT")


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    *,
    tokens: Column | str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each row.

    In expectation, the sample contains ``token_share`` of all ``tokens``, distributed over each column's levels
    according to ``targets``. Documents are never upsampled: a level with too few tokens is included in full, and the
    shortfall is redistributed to the other levels. If targets conflict, the first takes precedence.

    Every level gets its own factor, regardless of cardinality. The input is scanned twice, and is shuffled only if a
    column's factor table is too large to broadcast.

    Null is treated as a regular level, and null or negative token counts as zero. Sampling is deterministic given
    ``seed`` and ``doc_id`` (or the text if the id is null), so duplicate rows are sampled together. Existing output
    columns are overwritten, and empty input produces empty output.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "there must be a target, and token_share must be above 0 and at most 1"
        )
    level_cols = [_encode_level(F.col(name)) for name in targets]
    names = [f"level_{i}" for i in range(len(targets))]
    cells = docs.select(*level_cols, tokens).toDF(*names, "tokens").groupBy(*names)
    cells, metrics = run_with_metrics(
        cells.agg(F.expr("double(sum(greatest(tokens, 0))) AS tokens")),
        written,
        cells="count(*)",
    )

    margins = {
        name: _compute_margin(cells, name, target)
        for name, target in zip(names, targets.values())
    }
    if metrics["cells"] <= _COLLECTED_CELLS:
        factors = _rake_in_memory(cells, margins, token_share)
    else:
        factors = _rake_distributed(cells, metrics["cells"], margins, token_share)

    draw = uniform(F.coalesce(F.col("doc_id").cast("string"), "text"), "mix", seed)
    rows = docs.select(F.struct("*"), draw, *level_cols).toDF("row", "draw", *names)
    for name, level_factors in factors.items():
        rows = _with_factor(rows, name, level_factors)
    probability = _sampling_probability(names)
    output_row = (
        F.col("row")
        .withField("probability", probability)
        .withField("sampled", F.col("draw") < probability)
    )
    return rows.select(output_row.alias("row")).select("row.*")


def _encode_level(value: Column) -> Column:
    """Encode a value as a non-null string key, keeping null distinct from every other value."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _sampling_probability(names: Iterable[str]) -> Column:
    return F.exp(
        F.least(reduce(add, (F.col(f"{name}_factor") for name in names)), F.lit(0.0))
    )


def _compute_margin(cells: DataFrame, name: str, target: Target) -> DataFrame:
    """Return the ``available`` token count and target ``weight`` for each level of a column."""
    levels = cells.groupBy(name).agg(F.sum("tokens").alias("available"))
    if isinstance(target, TemperatureWeights):
        available = F.col("available")
        return levels.withColumn(
            "weight", F.when(available > 0, available**target.power).otherwise(0.0)
        )
    if not target or min(target.values()) < 0:
        raise ValueError("a target needs weights, and none may be negative")
    weights = cells.sparkSession.createDataFrame(
        pa.table({name: [*target], "weight": [*map(float, target.values())]})
    )
    return levels.join(
        weights.withColumn(name, _encode_level(F.col(name))), name, "left"
    ).fillna(0.0, "weight")


def _with_factor(
    rows: DataFrame, name: str, factors: pa.Table | DataFrame
) -> DataFrame:
    """Add the log factor for each row's level in column ``name``."""
    if isinstance(factors, pa.Table):
        if len(factors) <= _INLINE_LEVELS:
            levels, values = (F.lit(column.to_pylist()) for column in factors.columns)
            position = F.array_position(levels.cast("array<string>"), F.col(name)).cast(
                "int"
            )
            return rows.withColumn(
                f"{name}_factor", F.element_at(values.cast("array<double>"), position)
            )
        factors = rows.sparkSession.createDataFrame(factors)
    return lookup_join(rows, factors, [name], spread_by="draw", how="left")


def _rake_in_memory(
    cells: DataFrame, margins: Mapping[str, DataFrame], token_share: float
) -> dict[str, pa.Table]:
    """Rake cells that fit in driver memory, returning each column's levels and their log factors."""
    cell_table = cells.toArrow().sort_by([(name, "ascending") for name in margins])
    levels = {name: margin.toArrow().sort_by(name) for name, margin in margins.items()}
    level_indices = [
        pc.index_in(cell_table[name], margin[name]).to_numpy()
        for name, margin in levels.items()
    ]
    weights = [margin["weight"].to_numpy() for margin in levels.values()]
    factors = rake(level_indices, cell_table["tokens"].to_numpy(), weights, token_share)
    return {
        name: pa.table({name: levels[name][name], f"{name}_factor": factor})
        for name, factor in zip(levels, factors)
    }


def _rake_distributed(
    cells: DataFrame,
    num_cells: int,
    margins: Mapping[str, DataFrame],
    token_share: float,
) -> dict[str, DataFrame]:
    """Run the ``rake`` algorithm without collecting the cells, by joining each level's quota and factor onto them."""

    def join_levels(rows: DataFrame, levels: DataFrame, name: str) -> DataFrame:
        return written(
            adaptive_left_join(
                rows, levels, [name], spread_by=F.struct(*margins), at_most=num_cells
            )
        )

    margins = {name: written(margin) for name, margin in margins.items()}
    eligible_tokens = (
        df.selectExpr("sum(IF(weight > 0, available, 0))").first()[0]
        for df in margins.values()
    )
    budget = min(
        token_share * cells.selectExpr("sum(tokens)").first()[0], *eligible_tokens
    )
    for name, margin in margins.items():
        quota = _quota(margin, budget)
        factor = F.when(quota > 0, 0.0).otherwise(-np.inf)
        cells = join_levels(
            cells,
            margin.select(
                name, quota.alias(f"{name}_quota"), factor.alias(f"{name}_factor")
            ),
            name,
        )

    factors = {}
    expected = F.sum(F.col("tokens") * _sampling_probability(margins))
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for name in reversed(margins):
            factor = f"{name}_factor"
            step = F.when(
                expected > 0, F.log(F.max(f"{name}_quota") / expected)
            ).otherwise(0.0)
            updated_factors = cells.groupBy(name).agg(
                (F.max(factor) + step).alias(factor), step.alias("step")
            )
            updated_factors, metrics = run_with_metrics(
                updated_factors, written, largest="max(abs(step))"
            )
            factors[name] = updated_factors.drop("step")
            cells = join_levels(cells.drop(factor), factors[name], name)
            max_step = max(max_step, metrics["largest"])
        if max_step < _TOLERANCE:
            break
    return factors


def _quota(margin: DataFrame, budget: float) -> Column:
    """DataFrame equivalent of ``_allocate_quotas``: raise the tokens per unit weight until no more levels are capped."""
    available = F.col("available")
    weight = F.col("weight")
    tokens_per_weight, prev_uncapped = 0.0, None
    while True:
        is_uncapped = available > weight * tokens_per_weight
        totals = (
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(is_uncapped, 0.0).otherwise(available)),
        )
        num_uncapped, remaining_weight, capped_tokens = (
            margin.where(weight > 0).select(*totals).first()
        )
        if num_uncapped in (0, prev_uncapped):
            return F.least(available, weight * tokens_per_weight)
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / remaining_weight
        )
        prev_uncapped = num_uncapped


def rake(
    levels: Sequence[np.ndarray],
    tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    token_share: float,
) -> list[np.ndarray]:
    """Fit a log factor for each level of each column. A cell's probability is the product of its factors, capped at 1.

    ``levels`` holds each cell's level index in every column, and ``tokens`` holds each cell's token count.
    """
    available = [
        np.bincount(indices, tokens, len(weight))
        for indices, weight in zip(levels, weights)
    ]
    budget = min(
        token_share * tokens.sum(),
        *(totals[weight > 0].sum() for totals, weight in zip(available, weights)),
    )
    quotas = [
        _allocate_quotas(weight, totals, budget)
        for weight, totals in zip(weights, available)
    ]
    factors = [np.where(quota > 0, 0.0, -np.inf) for quota in quotas]
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for indices, quota, factor in reversed([*zip(levels, quotas, factors)]):
            probabilities = np.exp(
                np.minimum(
                    sum(
                        col_factors[level]
                        for col_factors, level in zip(factors, levels)
                    ),
                    0,
                )
            )
            expected = np.bincount(indices, tokens * probabilities, len(quota))
            steps = np.log(quota[expected > 0] / expected[expected > 0])
            factor[expected > 0] += steps
            max_step = np.abs(steps).max(initial=max_step)
        if max_step < _TOLERANCE:
            break
    return factors


def _allocate_quotas(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each level at its available tokens."""
    quotas = np.zeros(len(weights))
    remaining_weight = weights.sum()
    eligible = np.flatnonzero(weights > 0)
    for level in eligible[np.argsort(available[eligible] / weights[eligible])]:
        quotas[level] = min(
            available[level],
            budget * weights[level] / max(remaining_weight, weights[level]),
        )
        budget = budget - quotas[level]
        remaining_weight = remaining_weight - weights[level]
    return quotas
