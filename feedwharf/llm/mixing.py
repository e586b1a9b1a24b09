"""Mix sources to target weights by the cube method of balanced sampling (Deville and Tille, 2004).

A source sampled at a rate of 1.4 contributes one copy of every document, plus a second copy with
probability 0.4. Independent draws would miss the target because of sampling variance. The cube
method instead runs an unbiased random walk on the inclusion probabilities, preserving the expected
word and document counts, until all but a few are 0 or 1 (the flight phase). The rest are then
rounded by exhaustive search (the landing phase).

Each source is hash-partitioned into blocks of bounded size, which run the flight phase
independently. Undecided units are merged into fewer blocks until one block per source remains for
the landing phase. If one document is so long that no rounding comes close to the target, the
shorter documents are resampled at a rate that compensates for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedwharf.llm.common.expressions import (
    WORD_REGEX,
    column,
    text_or_empty,
    row_as_struct,
)
from feedwharf.operators.joins import (
    lookup_join,
    materialise_unless_small,
    semi_join,
    anti_join,
)
from feedwharf.operators.ordering import with_lag_and_lead
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

_UNIT_KEYS = ["id", "source", "unit_hash"]
_SAMPLED_WORDS_SQL = "sum(words * copies)"
_LANDING_UNITS = 6
_HEAVY_SHARE = 0.02
# Landing-phase cost of being off by one document, as a fraction of the mean words per document.
_DOCUMENT_PENALTY = 0.1
_EPSILON = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources. Sizes are measured in words.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0, or a sequence
            of weights cycled over the sources in code point order, nulls last.
        share: Target size of the mix, as a multiple of the total size of all sources.
        max_repeats: Cap on a source's contribution, as a multiple of its size. Any shortfall is
            redistributed to the other sources by weight, up to their own caps.
        seed: Random seed. The same rows and seed produce the same mix regardless of file layout.
        block_docs: Approximate number of documents that a task balances at a time.
        tolerance: Maximum relative deviation from a source's target before it is resampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_docs: int = 4096
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share, self.max_repeats, self.tolerance) < 0
        ):
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )
        if self.block_docs < 2 * _LANDING_UNITS:
            raise ValueError(f"block_docs must be at least {2 * _LANDING_UNITS}")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target`` and number of sampled ``copies``.

    Documents are never truncated and are sampled at most ``max_repeats`` times. Null or empty text
    has size 0, null is treated as its own source, and a source of size 0 contributes nothing. Rows
    with the same id, source and text get the same number of copies, and ids may be null. Ties in
    size are broken by hash, other columns are ignored, and empty input returns no rows.

    For a source with few documents, no integer copy counts may come close to the target.
    """
    sizes_df = _sizes(docs, _unit_columns(id_col, text_col, source_col), text_col)
    plan_df = lookup_join(sizes_df, _draw(sizes_df, config), _UNIT_KEYS)
    return plan_df.select(
        col("id").alias(id_col), "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each input row, unchanged, repeated as specified by ``plan_mix``."""
    unit_cols = _unit_columns(id_col, text_col, source_col)
    sampled_df = (
        _draw(_sizes(docs, unit_cols, text_col), config)
        .filter("copies > 0")
        .select(*_UNIT_KEYS, "copies")
    )
    joined_df = lookup_join(
        docs.select(*unit_cols, row_as_struct(docs)), sampled_df, _UNIT_KEYS
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but a few inclusion probabilities to 0 or 1, preserving ``constraints @ probs``.

    ``constraints`` has one row of word counts and one of document counts, with units sorted by
    ascending length. Each step decides at least one unit, longest first, and preserves the expected
    value of every probability. A step updates only three units, unless the longest is so large
    that all pending units are needed to offset it.
    """
    pending = np.flatnonzero(_is_undecided(probs)).tolist()
    probs, (words, rows) = probs.tolist(), constraints.tolist()
    while len(pending) > _LANDING_UNITS:
        estimated_total = len(pending) * words[pending[len(pending) // 2]]
        if 0 < _HEAVY_SHARE * estimated_total < words[pending[-1]]:
            active = pending
            direction = _project_onto_null_space(
                constraints[:, active], np.array([probs[unit] for unit in active])
            )
        else:
            active = i, j, k = pending[-3:]
            # The cross product of the constraints is orthogonal to both, unless they are parallel.
            cross = [
                words[a] * rows[b] - words[b] * rows[a]
                for a, b in ((j, k), (k, i), (i, j))
            ]
            direction = cross if any(cross) else [0, rows[k], -rows[j]]
        updates = [(unit, delta) for unit, delta in zip(active, direction) if delta]
        max_forward = min(
            ((delta > 0) - probs[unit]) / delta for unit, delta in updates
        )
        max_backward = min(
            (probs[unit] - (delta < 0)) / delta for unit, delta in updates
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, delta in updates:
            prob = probs[unit] + step * delta
            probs[unit] = prob if _is_undecided(prob) else round(prob)
        pending[-len(active) :] = [
            unit for unit in active if _is_undecided(probs[unit])
        ]
    return np.array(probs, np.float64)


def run_landing_phase(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities to the 0/1 assignment with the lowest balancing error."""
    pending = np.flatnonzero(_is_undecided(probs))
    rounded = np.rint(probs)
    if len(pending):
        candidates = np.array(list(product((0, 1), repeat=len(pending))))
        word_errors, row_errors = (
            constraints[:, pending] @ (candidates - probs[pending]).T
        )
        words_per_row = max(constraints[0].sum() / constraints[1].sum(), 1)
        cost = np.hypot(word_errors, _DOCUMENT_PENALTY * words_per_row * row_errors)
        rounded[pending] = candidates[cost.argmin()]
    return rounded


def _project_onto_null_space(constraints: np.ndarray, probs: np.ndarray) -> list[float]:
    """Project an update of the longest adjustable unit onto the null space of the constraints.

    Units with probabilities near 0 or 1 receive a smaller share of the compensating update.
    """
    stddevs = np.sqrt(probs * (1 - probs))
    basis, _ = np.linalg.qr((constraints * stddevs).T)
    pivot = np.flatnonzero(np.square(basis).sum(axis=1) < 0.999)[-1]
    return (
        stddevs * ((np.arange(len(probs)) == pivot) - basis @ basis[pivot])
    ).tolist()


def _is_undecided(prob: float | np.ndarray | Column) -> bool | np.ndarray | Column:
    return (prob > _EPSILON) & (prob < 1 - _EPSILON)


def _unit_columns(id_col: str, text_col: str, source_col: str) -> list[Column]:
    doc_id = column(id_col)
    source = column(source_col)
    unit_hash = xxhash64(doc_id, source, column(text_col))
    return [doc_id.alias("id"), source.alias("source"), unit_hash.alias("unit_hash")]


def _sizes(docs: DataFrame, unit_cols: list[Column], text_col: str) -> DataFrame:
    size = regexp_count(text_or_empty(text_col), lit(WORD_REGEX)).cast("bigint")
    return materialize_intermediate(docs.select(*unit_cols, size.alias("size")))


def _draw(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``source_size``, ``target`` and sampled ``copies`` for each distinct row."""
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(F.count("*") / config.block_docs).alias("n_blocks"),
    )
    sources_df = _with_targets(
        materialize_intermediate(_with_weights(sources_df, config.weights)), config
    )
    units_df = sizes_df.groupBy(_UNIT_KEYS).agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sampled_df = _correct_missed_targets(
        _cube_sample(lookup_join(units_df, sources_df, ["source"]), rate, config),
        config,
    )
    return sampled_df.select(*_UNIT_KEYS, "source_size", "target", "copies")


def _correct_missed_targets(sampled_df: DataFrame, config: MixConfig) -> DataFrame:
    """Resample each source that is outside the tolerance and keep the sample closer to its target."""
    longest = F.max(struct("words", "unit_hash", "copies")).alias("longest")
    residual = col("target") - expr(_SAMPLED_WORDS_SQL)
    residuals_df = sampled_df.groupBy("source", "target").agg(
        residual.alias("miss"), longest
    )
    residuals_df = materialize_intermediate(
        residuals_df.filter(F.abs("miss") > config.tolerance * col("target"))
    )
    if residuals_df.isEmpty():
        return sampled_df
    resampled_df = _resample_units(
        materialize_intermediate(
            lookup_join(sampled_df, residuals_df.drop("target"), ["source"])
        ),
        config,
    )
    new_residuals_df = resampled_df.groupBy("source", "target", "miss").agg(
        residual.alias("new_miss")
    )
    improved_sources_df = materialize_intermediate(
        new_residuals_df.filter("abs(new_miss) < abs(miss)")
    )
    improved_units_df = semi_join(resampled_df, improved_sources_df, ["source"]).select(
        sampled_df.columns
    )
    return anti_join(sampled_df, improved_sources_df, ["source"]).union(
        improved_units_df
    )


def _resample_units(units_df: DataFrame, config: MixConfig) -> DataFrame:
    """Resample units no longer than their source's residual (``miss``) at a rate that offsets it.

    If rounding the ``longest`` unit the other way would let the rest get closer to the target,
    flip its rounding and resample all the other units.
    """
    longest = col("longest")
    residual = col("miss")
    max_other_words = (col("source_size") - longest["words"]) * config.max_repeats

    def min_achievable_error(longest_copies: Column) -> Column:
        remaining_target = col("target") - longest["words"] * longest_copies
        return greatest(-remaining_target, remaining_target - max_other_words, lit(0))

    should_flip = min_achievable_error(
        longest["copies"] + signum(residual)
    ) < min_achievable_error(longest["copies"])
    step = when(should_flip, signum(residual)).otherwise(0).cast("bigint")
    is_longest = col("unit_hash") == longest["unit_hash"]
    is_eligible = (
        (col("words") > 0)
        & ~is_longest
        & (should_flip | (col("words") <= F.abs(residual)))
    )

    eligible_df = units_df.filter(is_eligible)
    rates_df = eligible_df.groupBy(
        "source", (residual - step * longest["words"]).alias("lack")
    ).agg(expr(f"{_SAMPLED_WORDS_SQL} AS taken"), expr("sum(words) AS size"))
    rates_df = materialise_unless_small(
        rates_df.selectExpr("source", "(taken + lack) / size AS rate")
    )
    rate = least(greatest("rate", lit(0.0)), lit(float(config.max_repeats)))
    resampled_df = _cube_sample(
        lookup_join(eligible_df, rates_df, ["source"]), rate, config
    ).drop("rate")
    copies = col("copies") + when(is_longest, step).otherwise(0)
    return (
        units_df.filter(~is_eligible)
        .withColumn("copies", copies)
        .unionByName(resampled_df)
    )


def _cube_sample(units_df: DataFrame, rate: Column, config: MixConfig) -> DataFrame:
    """Set each unit's ``copies`` to ``rate`` rounded up or down, balancing the totals per source."""
    pending_df = units_df.withColumns(
        {"copies": floor(rate), "chance": rate - floor(rate)}
    )
    ship_library(units_df.sparkSession)
    decided_dfs = []
    is_undecided = _is_undecided(col("chance"))
    for level in count():
        blocks_df = pending_df.withColumn(
            "draw", xxhash64("unit_hash", lit(config.seed), lit(level))
        )
        blocks_df = blocks_df.withColumn("block", pmod("draw", "n_blocks"))
        balanced_df = materialize_intermediate(
            blocks_df.groupBy("source", "block").applyInArrow(
                _balance_block, blocks_df.schema
            )
        )
        decided_dfs.append(balanced_df.filter(~is_undecided))
        next_n_blocks = ceil(col("n_blocks") * _LANDING_UNITS / config.block_docs)
        pending_df = balanced_df.filter(is_undecided).withColumn(
            "n_blocks", next_n_blocks
        )
        if pending_df.isEmpty():
            break
    copies = col("copies") + F.round("chance").cast("bigint")
    sampled_df = reduce(DataFrame.union, decided_dfs)
    return sampled_df.withColumn("copies", copies).drop("chance", "draw", "block")


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("words", "ascending"), ("draw", "ascending")])
    constraints = np.stack([block["words"].to_numpy(), block["rows"].to_numpy()])
    rng = np.random.default_rng(abs(block["draw"][0].as_py()))
    probs = run_flight_phase(block["chance"].to_numpy(), constraints, rng)
    if block["n_blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, constraints)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined_df = sources_df.join(weights_df, equal_null("source", "name"), "left")
        return joined_df.drop("name").fillna({"weight": 0.0})
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight = weight_array[(col("position") - 1) % len(weights)].alias("weight")
    flagged_df = sources_df.withColumn("comes_last", isnull("source"))
    numbered_df = with_lag_and_lead(
        flagged_df, [], ["comes_last", "source"], col("source")
    )
    return numbered_df.select(*sources_df.columns, weight)


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word targets by weighted water-filling, so uncapped sources absorb any shortfall."""
    size = col("source_size")
    weight = col("weight")
    max_words = size * float(config.max_repeats)
    level = 0.0
    while True:
        is_capped = max_words <= level * weight
        remaining_words = F.sum(size) * config.share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn(
                "target", least(max_words, level * weight)
            ).drop("weight")
        level = next_level
