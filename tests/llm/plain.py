"""Naive Python reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import combinations, groupby

from tokenizers import Tokenizer

from wedgework.llm.queries import tokenizer_file


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    """Return all word n-grams. Non-empty input with fewer than ``n`` words gives a single one."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def positions_to_spans(positions) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in groups)]


def unzip_spans(spans) -> tuple[tuple, tuple]:
    return tuple(start for start, _ in spans), tuple(end for _, end in spans)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def remove_repeated_spans(texts, length: int) -> list[tuple[list, bytes]]:
    """Remove duplicate substrings and return (removed spans, remaining bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        buf[i : i + length] for buf in encoded for i in range(len(buf) - length + 1)
    )
    results = []
    for buf in encoded:
        mask = bytearray(len(buf))
        for i in range(len(buf) - length + 1):
            if counts[buf[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        remaining = bytes(byte for byte, is_dup in zip(buf, mask) if not is_dup)
        results.append(
            (
                positions_to_spans(i for i, is_dup in enumerate(mask) if is_dup),
                remaining,
            )
        )
    return results


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def style_counts(text: str | None, stop_words) -> tuple[int, ...]:
    """Count uppercase letters, stop words, non-blank lines, bullet lines and ellipsis lines."""
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    bullets = tuple(f"{marker} " for marker in "-*•‣◦▪")
    return (
        sum(unicodedata.category(char) == "Lu" for char in text or ""),
        sum(word.lower() in stop_words for word in split_on_whitespace(text)),
        len(lines),
        sum(line.lstrip(" \t\v\f\r").startswith(bullets) for line in lines),
        sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines),
    )


def find_phrase_positions(text: str | None, phrases) -> list[tuple[int, str]]:
    words = plain_words(text)
    return [
        (i, label)
        for phrase, label in (
            (plain_words(phrase), label) for phrase, label in phrases.items()
        )
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]


def find_matching_windows(
    text: str | None, template: str | None, threshold: Fraction
) -> list[tuple]:
    """Return (start, n_common, n_aligned) for each matching window starting at a template word."""
    words = plain_words(text)
    pattern = plain_words(template)
    matches = []
    for start in (i for i, word in enumerate(words) if word in pattern):
        window = words[start : start + len(pattern) * 5 // 4]
        n_common = len({*window} & {*pattern})
        n_aligned = sum(map(str.__eq__, window, pattern))
        if (
            n_aligned == len(pattern)
            or len(pattern) >= 8
            and n_common >= threshold * len({*pattern})
        ):
            matches.append((start, n_common, n_aligned))
    return matches


def find_notices(
    text: str | None, templates, threshold: Fraction
) -> list[tuple[int, str, float]]:
    matches = []
    for label, template in templates:
        pattern = plain_words(template)
        ranks = {
            i: (*n, -i)
            for i, *n in find_matching_windows(text, template, threshold)
            if label
        }
        for start, rank in ranks.items():
            if rank == max(
                r for i, r in ranks.items() if abs(i - start) < len(pattern)
            ):
                notice = start, label, rank[0] / len({*pattern})
                score = 2 * rank[0] - len({*pattern})
                matches.append((notice, {*range(start, start + len(pattern))}, score))
    return sorted(
        {
            notice
            for notice, span, score in matches
            if not any(
                s > score and 2 * len(span & other) > len(span)
                for _, other, s in matches
            )
        }
    )


def parse_url(url: str | None) -> tuple[str, str, str]:
    host_and_path, _, query = (
        (url or "").partition("://")[2].partition("#")[0].partition("?")
    )
    host, slash, path = host_and_path.partition("/")
    return ascii_lower(host), slash + path, query


def canonicalize_url(url: str | None) -> tuple[str, str]:
    host, path, query = parse_url(url)
    host = host.rpartition("@")[2].removeprefix("www.")
    host = host.removesuffix(":80" if host.endswith(":80") else ":443").removesuffix(
        "."
    )
    params = (p for p in query.split("&") if p and not p.startswith("utm_"))
    clean_params = sorted(
        p for p in params if p.split("=")[0] not in ("fbclid", "gclid", "msclkid")
    )
    return host, path.rstrip("/") + (
        "?" + "&".join(clean_params) if clean_params else ""
    )


def url_verdict(url: str | None, rules, prefixes_first: bool) -> tuple[str | None, str]:
    """Return (rule, verdict) for the highest-priority matching (url, verdict, is_prefix) rule."""
    (url_host, url_path, _), matches = parse_url(url), []
    for rule_url, verdict, is_prefix in rules:
        host, path = (
            parse_url(rule_url)[:2] if is_prefix else canonicalize_url(rule_url)
        )
        matches_prefix = f".{url_host}".endswith(f".{host}") and url_path.startswith(
            path
        )
        if host and (
            matches_prefix if is_prefix else (host, path) == canonicalize_url(url)
        ):
            priority = is_prefix == prefixes_first, len(host + path), len(host)
            matches.append((priority, host + path, verdict))
    return max(matches, default=(None, None, "allow"))[1:]


def find_benchmark_hits(
    texts, benchmark_items, ngram_size: int
) -> list[tuple[int, set, list[str]]]:
    """Return (word count, contaminated word positions, matching benchmark ids) for each text."""
    index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in word_ngrams(plain_words(text), ngram_size):
            index[ngram].add(item_id)
    lengths, results = set(map(len, index)), []
    for words in map(plain_words, texts):
        ngrams = [
            (i, tuple(words[i : i + n]))
            for n in lengths
            for i in range(len(words) - n + 1)
        ]
        matches = [(i, ngram) for i, ngram in ngrams if ngram in index]
        hit_positions = {i + k for i, ngram in matches for k in range(len(ngram))}
        item_ids = {
            str(item)
            for _, ngram in matches
            for item in index[ngram]
            if item is not None
        }
        results.append((len(words), hit_positions, sorted(item_ids)))
    return results


def group_similar_texts(
    texts, ngram_size: int, threshold: Fraction
) -> tuple[list[set], list[set]]:
    """Group by Jaccard similarity and return each text's shingles and group member indices."""
    shingles = [
        set(word_ngrams(split_on_whitespace(ascii_lower(text)), ngram_size))
        for text in texts
    ]
    groups = [{i} for i in range(len(shingles))]
    numerator, denominator = threshold.as_integer_ratio()
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if (
            a
            and b
            and j not in groups[i]
            and denominator * min(len(a), len(b)) >= numerator * len(a)
        ):
            if denominator * (n_common := len(a & b)) >= numerator * (
                len(a) + len(b) - n_common
            ):
                for k in (merged := groups[i] | groups[j]):
                    groups[k] = merged
    return shingles, groups


def source_targets(
    sizes: dict, weights: dict, volume: Fraction, max_copies: int
) -> dict:
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while pending := [source for source in sizes if source not in targets]:
        budget = volume * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: budget * weights[s] / sum(weights[other] for other in pending)
            for s in pending
        }
        capped = {
            s: max_copies * sizes[s]
            for s in pending
            if shares[s] > max_copies * sizes[s]
        }
        targets |= capped or shares
    return targets


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one trie node row per conversation prefix.

    Each row holds the conv_id, depth, parent conv_id, member, child and leaf counts, words saved by
    prefix sharing in the subtree, and a digest of the ids of conversations that end at the node.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in members if prefix)
    rows = []
    for prefix, ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        parent_id = members[prefix[:-1]][0] if prefix else None
        n_leaves = sum(not n_children[node] for node in subtree)
        words_saved = sum(
            (len(members[p]) - 1) * len(split_on_whitespace(p[-1][1]))
            for p in subtree
            if p
        )
        terminal_digest = digest(
            ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        )
        counts = len(ids), n_children[prefix], n_leaves, words_saved
        rows.append((ids[0], len(prefix), parent_id, *counts, terminal_digest))
    return rows


def squared_distance(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def k_means(
    vectors, n_dimensions: int, n_clusters: int
) -> tuple[list[tuple], list[tuple]]:
    """Run three k-means iterations on vectors quantized to integers with a scale factor of 64.

    Returns the (vec_id, cluster, squared distance) rows and the centroids.
    """
    points = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in vectors
        if len(vector or ()) == n_dimensions
        if all(x is not None and abs(64 * x) < 2**53 for x in vector)
    ]
    shuffled = sorted(
        points, key=lambda p: ("z" if p[0] is None else digest(f"1:{p[0]}"), p[1])
    )
    centroids = [point for _, point in shuffled[:n_clusters]]

    def find_nearest_centroid(point) -> tuple[int, int]:
        return min((squared_distance(point, c), i) for i, c in enumerate(centroids))[
            ::-1
        ]

    for _ in range(3):
        clusters = defaultdict(list)
        for _, point in points:
            clusters[find_nearest_centroid(point)[0]].append(point)
        for i, members in clusters.items():
            centroids[i] = tuple(
                sum(column) // len(members) for column in zip(*members)
            )
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids
