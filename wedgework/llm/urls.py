"""Allow or block pages using an arbitrarily large list of exact URL and prefix rules.

Each page's URL is expanded into a few canonical match keys. A broadcast Bloom filter of the rules
discards nearly all of them on the map side. The remaining candidates go through an exact hash join
with the rules to remove false positives. Pages with no Bloom filter hit are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm.arrays import lengths_to_offsets
from wedgework.llm.bloom import BlockedBloomFilter
from wedgework.llm.columns import (
    PassthroughFrame,
    fold_case,
    index_range,
    let,
    null_to_empty,
)
from wedgework.llm.tasks import make_arrow_udf
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all

VERDICTS = ("allow", "block")
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"\A(utm_[^=]*|fbclid|gclid|msclkid)(=|\z)"
_MATCH_KEY_COLUMNS = ["host", "path", "is_prefix"]


def build_prefix_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a prefix rule table for ``classify_urls`` from (verdict, host, path) tuples."""
    rows = [
        {"url": f"://{host}{path}", "verdict": verdict} for verdict, host, path in rules
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema({"url": pa.string(), "verdict": pa.string()})
    )
    return spark.createDataFrame(table).withColumn("is_prefix", F.lit(True))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = "allow",
    prefixes_first: bool = False,
    bits_per_entry: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, and the best match's ``rule``, ``verdict`` and ``is_prefix``.

    If no rule matches, ``verdict`` is ``default``, and ``rule`` and ``is_prefix`` are null.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path follows it up to ``?`` or ``#``. ``rules`` has the columns url, verdict and is_prefix:

    - A prefix rule matches its host and all subdomains if the page's path starts with the rule's.
    - An exact rule matches one canonical URL, ignoring the scheme, user info, default port, leading
      ``www.``, trailing slashes, fragment, tracking parameters and parameter order.

    Exact rules take precedence over prefixes unless ``prefixes_first`` is set, and longer prefixes
    over shorter ones. Ties go to the longer host, then to "block". Rules with no host, or with a
    verdict not in ``VERDICTS``, are ignored.

    A URL that is null, empty or missing ``://`` has an empty host and path and never matches. Long
    URLs are not truncated. Duplicate rows are preserved, and either input may be empty. Other
    columns pass through unless a result column overwrites them.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}.")
    frame = PassthroughFrame(pages, url=url)
    urls = frame.df.withColumn("url", null_to_empty("url"))
    with scratch_scope() as keep:
        rule_table = _entries(rules)
        hashes = SizedFrame(
            rule_table.df.select(F.xxhash64(*_MATCH_KEY_COLUMNS).alias("hash")),
            rule_table.n_rows,
        )
        bloom = BlockedBloomFilter.of(hashes, bits_per_entry, max_filter_bytes)
        probed = _with_bloom_hits(urls, rule_table, bloom)
        hits = store(probed.select("url", F.inline("hits"))).df
        best_matches = keep(_select_best_matches(hits, rule_table, prefixes_first))
    unmatched, candidates = (
        probed.where(f"size(hits) {op} 0").drop("hits") for op in "=>"
    )
    hot_keys = HotKeys.sampled(["url"], urls)
    classified = union_all(
        unmatched, lookup_join(candidates, best_matches, ["url"], "left", hot_keys)
    )
    host, path, _ = _parts()
    result_columns = {
        "host": host,
        "path": path,
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", F.lit(default)),
        "is_prefix": F.col("is_prefix"),
    }
    return frame.restore(classified.withColumns(result_columns), *result_columns)


def _parts() -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return let(host, fold_case), path, query


def _match_key(host: Column, path: Column, is_prefix: bool) -> Column:
    return F.struct(
        host.alias("host"), path.alias("path"), F.lit(is_prefix).alias("is_prefix")
    )


def _canonical_match_key() -> Column:
    host, path, query = _parts()
    host = F.regexp_extract(host, r"(?s)\A(?:.*@)?(?:www\.)?(.*?)\.?(?::80|:443)?\z", 1)
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return _match_key(host, F.concat_ws("?", F.rtrim(path, F.lit("/")), query), False)


def _entries(rules: DataFrame) -> MaterializedTable:
    """Normalize and deduplicate rules, recording the prefixes' max host depth and path lengths."""
    host, path, _ = _parts()
    match_key = F.when(F.col("is_prefix"), _match_key(host, path, True)).otherwise(
        _canonical_match_key()
    )
    return store(
        rules.where(F.col("verdict").isin(*VERDICTS))
        .select(F.inline(F.array(match_key)), "verdict")
        .where("host != ''")
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.max("verdict").alias("verdict")),
        n_labels="coalesce(max(IF(is_prefix, size(split(host, '[.]')), 0)), 0)",
        path_lengths="concat_ws(' ', collect_set(IF(is_prefix, string(length(path)), NULL)))",
    )


def _with_bloom_hits(
    urls: DataFrame, rule_table: MaterializedTable, bloom: BlockedBloomFilter
) -> DataFrame:
    """Add a ``hits`` column with the URL's match keys that pass the Bloom filter."""
    spark = urls.sparkSession
    broadcast_bloom = spark.sparkContext.broadcast(bloom)
    path_lengths = F.lit(
        [int(n) for n in rule_table.metrics["path_lengths"].split()]
    ).cast("array<int>")

    def build_prefix_keys(url_parts: Column) -> Column:
        def build_domain_keys(n_dots: Column) -> Column:
            domain = F.call_function(
                "substring_index", url_parts.host, F.lit("."), -1 - n_dots
            )
            valid_lengths = F.filter(
                path_lengths, lambda n: n <= F.length(url_parts.path)
            )
            return F.transform(
                valid_lengths,
                lambda n: _match_key(domain, F.left(url_parts.path, n), True),
            )

        n_labels = F.least(
            F.size(F.split(url_parts.host, "[.]")),
            F.lit(rule_table.metrics["n_labels"]),
        )
        return F.flatten(F.transform(index_range(n_labels), build_domain_keys))

    def probe(hashes: pa.Array) -> pa.Array:
        is_hit = broadcast_bloom.value.may_contain(hashes.flatten().to_numpy())
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(hashes.value_lengths().to_numpy()), is_hit
        )

    host, path, _ = _parts()
    match_keys = F.array_append(
        let(_match_key(host, path, True), build_prefix_keys), _canonical_match_key()
    )
    hashes = F.transform(
        "forms", lambda key: F.xxhash64(*(key[name] for name in _MATCH_KEY_COLUMNS))
    )
    return (
        urls.withColumn("forms", match_keys)
        .withColumn("passes", make_arrow_udf(spark, probe, "array<boolean>")(hashes))
        .select(*urls.columns, F.expr("filter(forms, (form, i) -> passes[i]) AS hits"))
    )


def _select_best_matches(
    hits: DataFrame, rule_table: MaterializedTable, prefixes_first: bool
) -> DataFrame:
    """Return the highest-priority match (url, rule, verdict, is_prefix) for each matched URL."""
    lookup = (
        rule_table
        if rule_table.is_small
        else SizedFrame(rule_table.df.hint("shuffle_hash"))
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.col("is_prefix") == prefixes_first, F.length(rule), F.length("host")
    )
    return (
        lookup_join(
            hits,
            lookup,
            _MATCH_KEY_COLUMNS,
            hot=HotKeys.among(_MATCH_KEY_COLUMNS, hits),
        )
        .groupBy("url")
        .agg(
            F.max_by(
                F.struct(rule.alias("rule"), "verdict", "is_prefix"), priority
            ).alias("best")
        )
        .select("url", "best.*")
    )
