"""Queries that run the corpus operators on a directory of Parquet tables.

Each query takes (spark, data_dir) and returns one row per document, page, vector or conversation,
with counts and digests of the operator's output. This allows two runs to be compared without
transferring any text. Tokenizer files are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.rows import comma_separated
from wedgework.llm.chat import format_chats, extract_loss_text, parse_turns
from wedgework.llm.classifier import fit_classifier, score_documents
from wedgework.llm.clustering import KMeans, cluster_vectors
from wedgework.llm.decontamination import find_contamination
from wedgework.llm.digests import compute_id_digests
from wedgework.llm.licenses import scan_licenses
from wedgework.llm.mixing import MixConfig, cyclic_weights, plan_mix
from wedgework.llm.near_duplicates import find_near_duplicates
from wedgework.llm.prefix_trie import build_prefix_trie
from wedgework.llm.quality import evaluate_quality
from wedgework.llm.repeats import remove_repeats
from wedgework.llm.shingles import SimilarityConfig
from wedgework.llm.token_counts import count_tokens
from wedgework.llm.token_files import read_token_files, write_token_files
from wedgework.llm.urls import classify_urls, build_prefix_rules
from wedgework.plans.scratch import new_scratch_path, store
from wedgework.plans.skew import HotKeys, lookup_join

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)
RECIPE = MixConfig(volume=1.5, max_copies=2)
CLUSTERING = KMeans(n_dimensions=64, n_clusters=16, n_rounds=3, scale=64, seed=1)
N_FOLDS, LEAST_GOOD_SCORE = 5, 0.3
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read them back and checksum the token ids."""
    documents = read_table(spark, data_dir, "documents")
    return export_tokens(documents, new_scratch_path(spark, "tokens"))


def export_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Write token shards to ``path``, and read back (doc_id, start, n_tokens, ids_crc32)."""
    write_token_files(documents, path, tokenizer_file(TRAINING_TOKENIZER), END_ID)
    return read_token_files(documents.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_file(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules. ``base_failed`` flags short or repetitive documents."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the longest matching rule in ``URL_RULES``.

    If no rule matches, a page is allowed unless its canonical URL matches that of a ``url`` in
    ``blocklist``.
    """
    rules = build_prefix_rules(spark, URL_RULES)
    if blocklist is not None:
        rules = rules.union(blocklist.selectExpr("url", "'block'", "false"))
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), rules, prefixes_first=True
    )
    return classified.selectExpr(
        "page_id", "host", "path", "IF(is_prefix, rule, NULL) rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT domain || prefix AS rule, verdict
    FROM (VALUES {", ".join(map(str, URL_RULES))}) AS rules(verdict, domain, prefix)
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses from explicit names (``base_labels``) or license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text extracted from the output.

    A digest needs its complete input, so the few multi-part conversations are reassembled first.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    parts = (
        format_chats(turns)
        .withColumn("turns", parse_turns(formatted, F.col("open_role")))
        .select(
            *("conv_id", "part", "n_parts"),
            F.size("turns").cast("long").alias("n_turns"),
            F.length(formatted).cast("long").alias("formatted_chars"),
            F.array_join(lines, "").alias("transcript"),
            extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
        )
    )

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        )

    reassembled = (
        parts.where("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(concat_parts(name).alias(name) for name in ("transcript", "trained")),
        )
    )
    return reassembled.unionByName(
        parts.where("n_parts = 1").drop("part", "n_parts")
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 13-grams, and the items they match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing sources by ``SOURCE_WEIGHTS``."""
    documents = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS), RECIPE)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes.join(
        compute_id_digests(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children"),
        *("n_leaves", "saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to a cluster and report per-cluster and total inertia."""
    clusters = cluster_vectors(read_table(spark, data_dir, "embeddings"), CLUSTERING)
    digest = F.sha2(comma_separated("centroid"), 256).alias("centroid_sha256")
    summary = store(
        clusters.centroids.select("cluster", "n_vectors", "inertia", digest)
    )
    hot_clusters = HotKeys.counted(summary.df, ["cluster"], "n_vectors")
    return lookup_join(clusters.members, summary, ["cluster"], hot=hot_clusters).select(
        *("vec_id", "cluster", "distance"),
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clusters.inertia).cast("long").alias("inertia"),
        "centroid_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a fifth from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    return score_documents(
        documents, fit_classifier(documents, labels.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= LEAST_GOOD_SCORE).cast("int").alias("predicted"),
    )
