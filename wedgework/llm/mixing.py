"""Resample sources to target weights by assigning a copy count to each document.

A document's expected copy count is its source's target size divided by the source's actual size.
The fractional part is rounded by pivotal sampling (see ``pivotal``), so copy counts are unbiased
and every source deviates from its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_bits
from wedgework.llm.columns import (
    JOIN_KEY,
    WHITESPACE_CHARS,
    PassthroughFrame,
    with_join_key,
    split_into_words,
)
from wedgework.llm.pivotal import round_masses
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join

# Fixed-point scale. Masses are stored as integers so that transfers have no rounding error.
_PARTS_PER_WORD = 1 << 24


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The total budget, ``volume`` times the corpus size, is split across sources by weight. Each
    source is capped at ``max_copies`` times its own size, and any excess is redistributed to the
    remaining sources by weight.
    """

    volume: float = 1.0
    max_copies: int = 4
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self):
        if self.volume < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError("Needs volume >= 0, max_copies >= 1 and fan_in >= 2.")


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Return (source, weight) rows by repeating ``cycle`` over the sorted sources, nulls last."""
    sources = PassthroughFrame(documents, source=source).df.select("source").distinct()
    ranked = with_row_number(
        sources.withColumn("is_null", F.isnull("source")), [], ["is_null", "source"]
    )
    cycle_idx = (F.col("position") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in cycle])[cycle_idx].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "text",
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` names either a text column, measured in words, or an integer column such as a token
    count. ``weights`` contains (source, weight) rows, which are summed per source. Sources without
    a positive weight get no copies. The result depends on the seed, but not on partitioning or row
    order.

    Null or empty texts and null or negative counts have size 0 and are never sampled. Long texts
    are not truncated. A null source is treated as a separate source. Every row counts as a
    document, including duplicates and rows whose integer ``doc_id`` is null. Copies are split among
    rows with the same id, source and text, ordered by a hash of their other columns. Empty input
    produces empty output. Other columns pass through unless a result column replaces them.
    """
    passthrough = PassthroughFrame(documents, id=doc_id, source=source, measure=size)
    planned = _allocate_copies(passthrough.df, weights, config)
    return passthrough.restore(planned, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "text",
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by ``plan_mix``."""
    passthrough = PassthroughFrame(documents, id=doc_id, source=source, measure=size)
    planned = _allocate_copies(passthrough.df, weights, config)
    return passthrough.restore(
        planned.selectExpr("*", "explode(array_repeat(true, int(copies)))")
    )


def _allocate_copies(df: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Assign copy counts. Duplicate rows are rounded as one sampling unit and split its copies."""
    df = with_join_key(df, "source", "measure")
    is_text = dict(df.dtypes)["measure"] == "string"
    size = (
        F.size(split_into_words("measure", WHITESPACE_CHARS))
        if is_text
        else F.greatest("measure", F.lit(0))
    )
    # Wrap the source in a struct to make the join null-safe.
    source_key = F.struct("source").alias("origin")
    with scratch_scope() as store_result:
        row_sizes = df.select(*JOIN_KEY, source_key, size.cast("long").alias("size"))
        sizes = store(
            row_sizes.groupBy(*row_sizes.columns).agg(F.count("*").alias("n_rows"))
        ).df
        targets = _compute_source_targets(
            sizes, weights.where("weight > 0").select(source_key, "weight"), config
        )
        hot_sources = HotKeys.counted(targets.df, ["origin"], "n_units")
        expected_copies = F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0.0)
        ) * F.col("n_rows")
        capacity = F.col("size") * _PARTS_PER_WORD
        units = lookup_join(sizes, targets, ["origin"], hot=hot_sources).withColumns(
            {
                "stratum": F.xxhash64("origin"),
                "lot": random_bits(config.seed, *JOIN_KEY),
                "sure": F.when(F.col("size") > 0, F.floor(expected_copies)).otherwise(
                    0
                ),
                "capacity": capacity,
                "mass": F.rint(expected_copies % 1 * capacity).cast("long"),
            }
        )
        plan = store_result(
            round_masses(units.drop("origin"), config.fan_in).selectExpr(
                *JOIN_KEY,
                "size",
                "source_size",
                "target",
                "n_rows",
                "sure + int(mass > 0) AS n_taken",
            ),
            n_repeated="count_if(n_rows > 1)",
        )
    # The plan has one row per document, so use a shuffle join regardless of corpus size.
    planned = lookup_join(
        df,
        SizedFrame(plan.df),
        JOIN_KEY,
        hot=HotKeys.counted(plan.df, JOIN_KEY, "n_rows"),
    )
    ranked = planned.where("n_rows = 1").withColumn("position", F.lit(0))
    if plan.metrics["n_repeated"]:
        row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).alias("content")
        duplicates = with_row_number(
            planned.where("n_rows > 1").select("*", row_hash), JOIN_KEY, ["content"]
        )
        ranked = ranked.unionByName(duplicates.drop("content"))
    return ranked.withColumn("copies", F.expr("(n_taken + position) DIV n_rows"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> MaterializedTable:
    """Compute one (origin, n_units, source_size, target) row per source using water-filling."""
    sources = store(
        sizes.unionByName(weights, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.count("size").alias("n_units"),
            F.expr("sum(size * n_rows) AS source_size"),
            F.expr("coalesce(sum(double(weight)), 0) AS weight"),
        )
        .where("n_units > 0"),
        size="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )
    budget = config.volume * sources.metrics["size"]
    cap = F.col("source_size") * float(config.max_copies)
    n_capped = 0
    capped_size = 0.0
    uncapped_weight = sources.metrics["weight"]
    allocation = F.lit(0.0)
    while uncapped_weight:
        allocation = F.col("weight") * float(budget - capped_size) / uncapped_weight
        is_capped = allocation > cap
        prev_n_capped = n_capped
        n_capped, capped_size, uncapped_weight = sources.df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped:
            break
    return store(
        sources.df.withColumn("target", F.least(allocation, cap)).drop("weight")
    )
