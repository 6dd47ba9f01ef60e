"""Data skew tests: no single task may receive all copies of a row that dominates the corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FIXED_PARTITIONS_CONF,
    assert_rows_equal,
    max_partition_fraction,
    collect_rows,
)
from tests.llm.corpus import generate_prose
from wedgework import settings
from wedgework.llm import mixing
from wedgework.llm.licenses import scan_licenses
from wedgework.llm.near_duplicates import find_near_duplicates
from wedgework.llm.queries import TRAINING_TOKENIZER, tokenizer_file
from wedgework.llm.repeats import remove_repeats
from wedgework.llm.token_files import read_token_files, write_token_files
from wedgework.session import overridden

N_COPIES, N_OTHERS = 1200, 3
MAX_PARTITION_FRACTION = 0.4
# The license line is synthetic test data.
TEXT = f"{generate_prose(1, 60)}\nReleased under the MIT License"


@pytest.fixture
def corpus(spark):
    is_unique = F.col("id") < N_OTHERS
    with overridden(spark, {**FIXED_PARTITIONS_CONF, settings.HOT_KEY_ROWS: "20"}):
        yield spark.range(N_COPIES + N_OTHERS, numPartitions=24).select(
            F.when(is_unique, F.col("id")).alias("doc_id"),
            F.when(is_unique, F.concat(F.lit("other"), "id"))
            .otherwise(TEXT)
            .alias("text"),
            F.lit("web").alias("source"),
            F.create_map(F.lit("crawl"), F.lit(1)).alias("tags"),
        )


@pytest.mark.parametrize(
    ("operator", "marks_a_copy"),
    [
        (find_near_duplicates, "component_id IS NULL"),
        (remove_repeats, "octet_length(kept_bytes) = 0"),
        (scan_licenses, "score = 1"),
    ],
)
def test_result_join_spreads_duplicates_across_partitions(
    corpus, operator, marks_a_copy
):
    flagged_df = operator(corpus).selectExpr(
        "spark_partition_id() AS task", f"{marks_a_copy} AS copy"
    )
    partition_sizes = [
        n for _, n in collect_rows(flagged_df.where("copy").groupBy("task").count())
    ]
    assert (
        sum(partition_sizes) == N_COPIES
        and max(partition_sizes) < MAX_PARTITION_FRACTION * N_COPIES
    )


def test_duplicates_are_rounded_as_one_unit(corpus, monkeypatch):
    unit_counts = []
    original_round_masses = mixing.round_masses

    def record_unit_count(units_df, fan_in):
        unit_counts.append(units_df.count())
        return original_round_masses(units_df, fan_in)

    monkeypatch.setattr(mixing, "round_masses", record_unit_count)
    planned_df = mixing.plan_mix(
        corpus, mixing.cyclic_weights(corpus, [1]), mixing.MixConfig(1.25)
    )
    copy_histogram_df = planned_df.where("doc_id IS NULL").groupBy("copies").count()
    assert unit_counts == [N_OTHERS + 1]
    assert_rows_equal(copy_histogram_df, [(1, N_COPIES * 3 // 4), (2, N_COPIES // 4)])
    assert max_partition_fraction(planned_df) < MAX_PARTITION_FRACTION


def test_duplicates_are_spread_across_token_shards(spark, corpus, tmp_path):
    path = str(tmp_path / "tokens")
    shards_df = write_token_files(
        corpus, path, tokenizer_file(TRAINING_TOKENIZER), end_id=0
    )
    assert (
        max(row.n_documents for row in shards_df.collect())
        < MAX_PARTITION_FRACTION * N_COPIES
    )
    sorted_df = read_token_files(spark, path).orderBy("start").select("doc_id")
    assert collect_rows(sorted_df) == [*zip(range(N_OTHERS)), *[(None,)] * N_COPIES]
