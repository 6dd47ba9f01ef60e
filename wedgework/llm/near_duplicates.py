"""Group near-duplicate documents using SetSketch LSH, verifying every edge on full shingle sets.

1. Sketch each text's shingles. All texts with the same shingle set collapse into one *node*.
2. Split each sketch into bands. Nodes with an identical band share a *bucket*.
3. Compare each node only with its bucket's smallest node, the *pivot*: first by the joint
   likelihood of their sketches, then exactly. This is linear in bucket size and connects almost
   every group.
4. Buckets that still span several connected components may contain more edges. Their members go
   through an exact ``prefix_filter``, and the remaining candidate pairs are verified in ``tiles``.

Bucket sizes are not capped, so the groups match those of an all-pairs comparison in every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wedgework.llm.arrays import rows_to_binary, flatten_to_bytes
from wedgework.llm.columns import JOIN_KEY, PassthroughFrame, with_join_key
from wedgework.llm.prefix_filter import with_prefixes
from wedgework.llm.set_sketch import REGISTER, JointEstimate, pack_low_bits, sketch
from wedgework.llm.shingles import SimilarityConfig, shingle_sets
from wedgework.llm.tasks import Batches, Columns, map_batches, slices_by_bytes
from wedgework.llm.tiles import links_between_classes
from wedgework.operators.components import components_from_edges, label_components
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, has_hot_keys, lookup_join
from wedgework.plans.tally import union_all

_SLICE_BYTES = 1 << 20


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Each group keeps the document with the smallest integer ``doc_id``, with nulls last and ties
    broken by a hash of the text. Rows with the same id and text are treated as one document and
    get the same result.

    Null, empty and blank texts have no shingles and never match other documents. Long texts are
    not truncated. Empty input produces empty output. Other columns pass through unless a result
    column replaces them.
    """
    passthrough = PassthroughFrame(documents, id=doc_id, text=text)
    texts = with_join_key(passthrough.df, "text")
    groups = _build_duplicate_groups(texts, similarity)
    flagged = lookup_join(
        texts, groups, JOIN_KEY, hot=HotKeys.counted(groups.df, JOIN_KEY, "n_rows")
    )
    return passthrough.restore(flagged, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one unchanged row for each document that ``find_near_duplicates`` marks as kept."""
    passthrough = PassthroughFrame(documents, id=doc_id, text=text)
    texts = with_join_key(passthrough.df, "text")
    groups = _build_duplicate_groups(texts, similarity)
    duplicates = groups.where("NOT kept OR n_rows > 1", groups.metrics["n_special"])
    hot_keys = HotKeys.counted(duplicates.df, JOIN_KEY, "n_rows")
    flagged = lookup_join(
        texts, duplicates.select(*JOIN_KEY, "kept"), JOIN_KEY, "left", hot_keys
    )
    deduplicated = flagged.where("kept IS NULL")
    if groups.metrics["n_repeated"]:
        deduplicated = deduplicated.union(
            flagged.where("kept").dropDuplicates(JOIN_KEY)
        )
    return passthrough.restore(deduplicated)


def _build_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Return one (n_rows, n_shingles, component_id, kept) row per ``JOIN_KEY``."""
    texts = texts.select(*JOIN_KEY, F.col("id").cast("long"), "text")
    id_cols = [*JOIN_KEY, "id"]
    schema = "key_id long, key_hash long, id long, n_shingles long, digest binary, registers binary"
    with scratch_scope() as store_result:
        sketches = store(
            map_batches(texts, partial(_sketch_batches, similarity), schema)
        ).df
        first_doc = F.min(F.struct(*id_cols, "n_shingles", "registers")).alias("first")
        nodes = store(
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc, F.count("*").alias("n_copies"))
            .select(
                "digest",
                "n_copies",
                "first.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        labelled = _with_component_labels(
            nodes.df, _find_components(texts, nodes, similarity)
        )
        members = labelled.select("digest", *id_cols, F.col("label").alias("root"))
        components = label_components(members, F.struct(*id_cols)).select(
            "digest", "component"
        )
        documents = sketches.groupBy(*id_cols, "n_shingles", "digest").count()
        hot_digests = HotKeys.among(["digest"], sketches)
        canonical_doc = F.coalesce("component", F.struct(*id_cols))
        component_lookup = SizedFrame(components, nodes.n_rows, nodes.column_bytes)
        return store_result(
            lookup_join(
                documents, component_lookup, ["digest"], "left", hot_digests
            ).select(
                *JOIN_KEY,
                F.col("count").alias("n_rows"),
                "n_shingles",
                canonical_doc["id"].alias("component_id"),
                (canonical_doc == F.struct(*id_cols)).alias("kept"),
            ),
            n_special="count_if(NOT kept OR n_rows > 1)",
            n_repeated="count_if(kept AND n_rows > 1)",
        )


def _find_components(
    texts: DataFrame, nodes: MaterializedTable, similarity: SimilarityConfig
) -> SizedFrame:
    """Return connected components as one (vertex, root) row per node with at least one edge."""
    bands = nodes.df.select("node", F.explode(_lsh_buckets(similarity)).alias("bucket"))
    members = _filter_shared_buckets(bands)
    profiles = _build_shingle_profiles(
        texts, nodes, store(members.df.select("node").distinct()), similarity
    )
    edges = _confirmed(_build_pivot_pairs(members), profiles, similarity)
    components = components_from_edges(edges)

    unresolved = _find_unresolved_nodes(members, components)
    if not unresolved.n_rows:
        return components
    unresolved_profiles = store(lookup_join(profiles.df, unresolved, ["node"]))
    candidates = with_prefixes(unresolved_profiles, similarity)
    if not candidates.n_rows:
        return components
    new_edges = store(
        links_between_classes(candidates.df, unresolved_profiles, similarity)
    )
    return (
        components_from_edges(SizedFrame(edges.df.union(new_edges.df)))
        if new_edges.n_rows
        else components
    )


def _lsh_buckets(similarity: SimilarityConfig) -> Column:
    """Return an array with one bucket hash per band of the ``registers`` column."""
    n_bytes = similarity.band_registers * REGISTER.itemsize
    band_hash = f"xxhash64(b, substring(registers, b * {n_bytes} + 1, {n_bytes}))"
    return F.expr(f"transform(sequence(0, {similarity.n_bands - 1}), b -> {band_hash})")


def _with_component_labels(df: DataFrame, components: SizedFrame) -> DataFrame:
    """Add ``label``: the root of the node's component, or the node itself if it has no edges."""
    labels = components.select(node="vertex", label="root")
    return lookup_join(df, labels, ["node"], "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _filter_shared_buckets(members: DataFrame) -> MaterializedTable:
    """Keep (bucket, node) rows of multi-node buckets, adding the bucket's ``pivot`` and size ``n``.

    Regular buckets use a window, which needs one shuffle. Hot ones are aggregated and joined back.
    """

    def bucket_aggs(over_clause: str = "") -> list[Column]:
        return [
            F.expr(f"min(node) {over_clause} AS pivot"),
            F.expr(f"count(*) {over_clause} AS n"),
        ]

    hot_buckets = HotKeys.sampled(["bucket"], members)
    parts = []
    if has_hot_keys(hot_buckets):
        hot_members, members = (
            hot_buckets.join(members, ["bucket"], how) for how in ("semi", "anti")
        )
        bucket_stats = store(hot_members.groupBy("bucket").agg(*bucket_aggs()))
        parts.append(
            lookup_join(hot_members, bucket_stats, ["bucket"], hot=hot_buckets)
        )
    parts.append(members.select("*", *bucket_aggs("OVER (PARTITION BY bucket)")))
    return store(union_all(*parts).where("n > 1"))


def _find_unresolved_nodes(
    members: MaterializedTable, components: SizedFrame
) -> MaterializedTable:
    """Return (node, label, home) for each node that shares a bucket with another component.

    Each bucket's pivot is excluded from the check. ``home`` is the smallest pivot of those buckets.
    """
    non_pivots = _with_component_labels(
        members.df.where("node != pivot AND n > 2"), components
    )
    mixed_buckets = store(
        non_pivots.groupBy("bucket")
        .agg(F.expr("min(label) < max(label) AS is_mixed"))
        .where("is_mixed")
        .select("bucket")
    )
    hot_buckets = HotKeys.counted(members.df.where("node = pivot"), ["bucket"], "n")
    unresolved = lookup_join(
        non_pivots, mixed_buckets, ["bucket"], "left_semi", hot_buckets
    )
    return store(unresolved.groupBy("node", "label").agg(F.min("pivot").alias("home")))


def _build_pivot_pairs(members: MaterializedTable) -> MaterializedTable:
    """Return distinct (src, dst) pairs of each pivot and the other members of its bucket."""
    pairs = members.df.where("node != pivot").selectExpr("pivot AS src", "node AS dst")
    return store(pairs.distinct())


def _build_shingle_profiles(
    texts: DataFrame,
    nodes: MaterializedTable,
    candidates: MaterializedTable,
    similarity: SimilarityConfig,
) -> MaterializedTable:
    """Materialize sketches and full shingle sets for ``candidates``. No other sets are stored."""
    keys = store(
        lookup_join(nodes.df, candidates, ["node"], "left_semi").select(
            *JOIN_KEY, "node"
        )
    )
    hot_keys = HotKeys.counted(nodes.df, JOIN_KEY, "n_copies")
    node_texts = (
        lookup_join(texts, keys, JOIN_KEY, hot=hot_keys)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    schema = "node long, n_shingles long, registers binary, low_bits binary, shingles array<long>"
    return store(map_batches(node_texts, partial(_sketch_batches, similarity), schema))


def _confirmed(
    pairs: MaterializedTable, profiles: MaterializedTable, similarity: SimilarityConfig
) -> MaterializedTable:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Full shingle sets are joined only for pairs that pass the sketch filter.
    """
    hot_pivots = HotKeys.among(["src"], pairs.df)

    def join_profiles(df: DataFrame, *cols: str) -> DataFrame:
        for side, hot_keys in (("dst", None), ("src", hot_pivots)):
            lookup = profiles.select(
                **{side: "node"}, **{f"{side}_{name}": name for name in cols}
            )
            df = lookup_join(df, lookup, [side], hot=hot_keys)
        return df

    pair_sketches = join_profiles(pairs.df, "n_shingles", "registers")
    candidates = map_batches(
        pair_sketches,
        partial(_filter_candidate_pairs, similarity),
        "src long, dst long",
    )
    n_common = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast("long")
    n_union = F.size("src_shingles") - F.col("n_common") + F.size("dst_shingles")
    return store(
        join_profiles(candidates, "shingles")
        .withColumn("n_common", F.explode(F.array(n_common)))
        .where(similarity.is_reached(F.col("n_common"), n_union))
        .select("src", "dst")
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], _SLICE_BYTES):
            chunk = batch[row_slice]
            shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
            registers = sketch(shingles, np.diff(offsets), similarity.n_registers)
            yield {
                **dict(zip(chunk.column_names, chunk.columns, strict=True)),
                "n_shingles": np.diff(offsets),
                "digest": pa.array(
                    xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ),
                "registers": rows_to_binary(registers),
                "low_bits": rows_to_binary(pack_low_bits(registers)),
                "shingles": pa.LargeListArray.from_arrays(
                    offsets, shingles.view(np.int64)
                ),
            }


def _filter_candidate_pairs(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    sides = ("src", "dst")
    for batch in batches:
        flat = (
            flatten_to_bytes(batch[f"{side}_registers"])[0].view(REGISTER)
            for side in sides
        )
        registers = (values.reshape(-1, similarity.n_registers) for values in flat)
        sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in sides]
        mask = JointEstimate(*registers, *sizes).may_reach(
            similarity.threshold, similarity.risk
        )
        mask &= similarity.is_reached(np.minimum(*sizes), np.maximum(*sizes))
        yield {side: batch[side].filter(mask) for side in sides}
