"""Five-stage pipeline that converts raw documents into token shards for training.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All but the last pass the columns of ``docs`` through
unchanged, regardless of column names or nulls. Every stage returns empty output for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wedgework.llm.decontamination import drop_contaminated
from wedgework.llm.mixing import cyclic_weights, mix_sources
from wedgework.llm.near_duplicates import drop_near_duplicates
from wedgework.llm.quality import drop_low_quality
from wedgework.llm.queries import RECIPE, SOURCE_WEIGHTS, export_tokens, read_table
from wedgework.llm.shingles import SimilarityConfig
from wedgework.plans.scratch import new_scratch_path, store
from wedgework.plans.sizes import SizedFrame
from wedgework.session import get_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule.

    Null and empty texts fail the minimum word count. Long texts are not truncated, and thresholds
    are inclusive. Rows are evaluated independently, so duplicates are all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts never match other documents and are kept. Long texts are not truncated.
    Null ids sort last, and ties on id are broken by text hash. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents in which at least 5% of the text overlaps the ``benchmark`` table.

    Null and empty texts have no words and are kept. Long texts are not truncated. Rows are
    evaluated independently, so duplicates are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their id.

    Null and empty texts have no words and are dropped. Long texts are not truncated. A null source
    sorts last. Duplicate rows and rows with a null id are treated as regular documents.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), RECIPE)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards, then read them back to return each document's location and checksum.

    A null or empty text is encoded as just the EOS token. Long texts are not truncated. Null ids
    sort last, and rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored.
    """
    return export_tokens(docs, output or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing to Parquet between stages.

    Shards are written to ``output``, which must be a new directory. If it is omitted, they are
    written to a scratch directory that is removed when the application ends.
    """
    docs = SizedFrame(read_table(spark, sf_dir, "documents"))
    *filter_stages, (_, export_stage) = STAGES
    for _, stage in filter_stages:
        previous_docs = docs
        docs = store(stage(spark, docs.df, sf_dir))
        previous_docs.discard()
    result_df = export_stage(spark, docs.df, sf_dir, output)
    docs.discard()
    return result_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token shards")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.tables, arguments.output)
