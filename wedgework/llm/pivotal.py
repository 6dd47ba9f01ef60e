"""Pivotal rounding of weighted fractions (Deville and Tillé, 1998).

Each unit has a ``mass`` between 0 and its ``capacity``. Mass is transferred between two undecided
units until one is empty or full, in a random direction chosen to preserve each unit's expected
mass. Transfers preserve the total, so a group's rounding error is less than one unit's capacity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_bits
from wedgework.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64, to_unit_floats
from wedgework.llm.tasks import Batches, Columns, grouped, map_batches, rebatch_by_group
from wedgework.plans.scratch import store
from wedgework.plans.tally import union_all

_UNDECIDED_CONDITION = "mass > 0 AND mass < capacity"
_BATCH_ROWS = 1 << 16


def round_masses(units: DataFrame, fan_in: int) -> DataFrame:
    """Round each ``mass`` to 0 or ``capacity``, preserving ``stratum`` totals up to rounding error.

    ``units`` must also have ``n_units``, the stratum's row count, and ``lot``, a random seed that
    together with the mass and capacity determines all draws. Each node of a reduction tree rounds
    about ``fan_in`` units and passes its remaining undecided unit to the next level.
    """
    decided_dfs = []
    for level in count():
        n_nodes = F.ceil(F.col("n_units") / fan_in)
        seed = random_bits(level, "lot")
        node = F.xxhash64("stratum", F.pmod(seed, n_nodes))
        units = units.withColumns({"n_units": n_nodes, "lot": seed, "group": node})
        schema = ", ".join(f"{name} {dtype}" for name, dtype in units.dtypes)
        rounded = store(
            map_batches(grouped(units), _round_nodes, schema),
            n_open=f"count_if({_UNDECIDED_CONDITION})",
        )
        decided_dfs.append(rounded.df.where(f"NOT ({_UNDECIDED_CONDITION})"))
        units = rounded.df.where(_UNDECIDED_CONDITION)
        if not rounded.metrics["n_open"]:
            return union_all(*decided_dfs).drop("group", "lot", "n_units")


def pivotal_round(
    group: np.ndarray,
    seeds: np.ndarray,
    mass: np.ndarray,
    capacity: np.ndarray,
    is_root: np.ndarray,
) -> np.ndarray:
    """Round masses by repeatedly pairing adjacent undecided units within each group.

    At most one unit per group remains undecided, and none where ``is_root`` is true.
    """
    mass, seeds, active = mass.copy(), seeds.view(np.uint64), np.arange(len(mass))
    while True:
        active = active[(mass[active] > 0) & (mass[active] < capacity[active])]
        seeds = seeds + GOLDEN_GAMMA
        rank = np.arange(len(active))
        rank -= np.maximum.accumulate(rank * run_start_mask(group[active]))
        pair_ends = np.flatnonzero(rank % 2)
        if not len(pair_ends):
            break
        a, b = active[pair_ends - 1], active[pair_ends]
        gain = np.minimum(capacity[a] - mass[a], mass[b])
        loss = np.minimum(capacity[b] - mass[b], mass[a])
        draw = to_unit_floats(mix64(mix64(seeds[a]) + rank[pair_ends].view(np.uint64)))
        transfer = np.where(draw * (gain + loss) < loss, gain, -loss)
        mass[a] += transfer
        mass[b] -= transfer
    last = active[is_root[active]]
    mass[last] = capacity[last] * (
        to_unit_floats(mix64(seeds[last])) * capacity[last] < mass[last]
    )
    return mass


def _round_nodes(batches: Batches) -> Iterator[Columns]:
    input_columns = ("group", "lot", "mass", "capacity")
    for batch in rebatch_by_group(batches, _BATCH_ROWS):
        batch = batch.sort_by([(name, "ascending") for name in input_columns])
        is_root = batch["n_units"].to_numpy() == 1
        mass = pivotal_round(
            *(batch[name].to_numpy() for name in input_columns), is_root
        )
        yield {
            **dict(zip(batch.column_names, batch.columns, strict=True)),
            "mass": mass,
        }
