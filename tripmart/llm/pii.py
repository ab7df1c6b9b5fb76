"""PII detection by bootstrapping context patterns, using only DataFrame functions.

Follows Brin (1998) and Agichtein and Gravano (2000):

1. A *mention* is any identifier-like substring, and an *instance* is its text. Instances that
   contain an email, IP address, card or phone number are the seeds.
2. A mention's *patterns* are its surrounding words: "at _", "me at _", "_ is my". A pattern is kept
   only if most occurrences of its words across the corpus are adjacent to a mention.
3. Patterns and instances form a bipartite graph. A pattern's confidence is the mean over its
   distinct instances, so duplicate documents do not raise it. A trusted pattern propagates its
   confidence to its unknown instances, which support other patterns in the next iteration.

Confidence decays with each hop from the seeds, and iteration stops when no new instances are found.
Every mention of a discovered instance becomes an `identifier` span. So does a seed that the base
rules miss because it adjoins another number, such as a card directly after a phone number.
Intermediate tables store only hashes of instances, never their text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.skew import skew_aware_lookup
from tripmart.llm.spans import (
    find_base_pii_spans,
    sort_spans,
    find_matches,
    redact_spans,
    span,
    bind_once,
)
from tripmart.operators.sifting import apply_bloom_filter
from tripmart.storage.scratch import materialize

# Spaces and brackets separate digit groups in one number, except next to ten digits or a dotted quad.
_WHOLE_NUMBER = r"[0-9]{10}|[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
_DIGIT_GAP = (
    rf"(?<=[0-9])(?<!{_WHOLE_NUMBER})[ ().-]{{1,2}}(?=[0-9])(?!{_WHOLE_NUMBER})"
)

# Match letters up to a digit, @ or underscore, then more such characters with optional separators.
MENTION_PATTERN = (
    r"(?<![\p{L}0-9_@])(?<!\p{L}[.%+/-])[+(]?(?:\p{L}++[.%+/-]?)*+[0-9_@]"
    rf"(?:[\p{{L}}0-9_@]++|[.%+/:-](?=[\p{{L}}0-9_@])|{_DIGIT_GAP})*+"
)
MIN_MENTION_LENGTH = 6

_WORD = r"\p{L}+"
_NARROW_GAP = r"\A[ ().-]+\z"
_CONTEXT_LENGTH = 64


@dataclass(frozen=True)
class TrustThresholds:
    """Thresholds for accepting a pattern or an instance.

    A pattern needs `min_support` distinct known instances and `min_confidence`, and at least
    `min_selectivity` of the occurrences of its words must be adjacent to a mention. An instance
    needs at least `min_coverage` of its mentions to match a single trusted pattern, which excludes
    common dates or amounts that match only incidentally.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.5
    min_coverage: float = 0.2


class BootstrapResult(NamedTuple):
    """The trusted `patterns` with their confidence, and the `spans` that they add to each text."""

    patterns: DataFrame
    spans: DataFrame


def find_personal_data(
    docs: DataFrame, thresholds: TrustThresholds = TrustThresholds()
) -> DataFrame:
    """Return each row's `doc_id`, the original row as `doc`, and the sorted PII `spans` in `text`.

    The full text is scanned; null or empty text has no spans. Spans depend only on the text and the
    corpus, so null ids and duplicate rows need no special handling.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        _text_key().alias("text_key"),
        find_base_pii_spans(F.col("text")).alias("base"),
        F.col("doc_id").alias("id"),
    )
    joined = skew_aware_lookup(
        keyed_docs, bootstrap_patterns(docs, thresholds).spans, "text_key", "id"
    )
    merged = bind_once(sort_spans(F.concat("base", "added")), _deduplicate_spans)
    spans = F.when(F.isnull("added"), F.col("base")).otherwise(merged)
    return joined.select(F.col("id").alias("doc_id"), "doc", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, thresholds: TrustThresholds = TrustThresholds()
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with `[KIND]`, keeping all rows and nulls."""
    redacted = bind_once(
        F.col("spans"), lambda spans: redact_spans(F.col("doc.text"), spans)
    )
    annotated_docs = find_personal_data(docs, thresholds)
    return annotated_docs.select(
        *(
            (redacted if name == "text" else F.col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def bootstrap_patterns(
    docs: DataFrame, thresholds: TrustThresholds = TrustThresholds()
) -> BootstrapResult:
    """Bootstrap from the seeds across all texts until no trusted pattern finds a new instance."""
    mentions = materialize(_extract_mentions(docs))
    graph = materialize(_build_pattern_graph(docs, mentions, thresholds))
    instances = materialize(
        mentions.groupBy("instance")
        .agg(F.max("is_seed").alias("is_seed"), F.count("*").alias("all_mentions"))
        .join(graph.select("instance").distinct(), "instance")
        .withColumn("confidence", F.when(F.col("is_seed"), 1.0))
    )
    while True:
        scored_edges = skew_aware_lookup(graph, instances, "instance", "pattern")
        patterns = materialize(_select_trusted_patterns(scored_edges, thresholds))
        new_instances = materialize(
            _find_new_instances(scored_edges, patterns, thresholds)
        )
        if new_instances.isEmpty():
            return BootstrapResult(
                patterns, _aggregate_discovered_spans(mentions, instances)
            )
        instances = materialize(
            instances.join(new_instances, "instance", "left")
            .withColumn("confidence", F.coalesce("confidence", "gained"))
            .drop("gained")
        )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop `identifier` spans contained in the preceding span. `spans` must be sorted."""

    def is_duplicate(current: Column, i: Column) -> Column:
        return (current.kind == "identifier") & (
            F.zeroifnull(F.get(spans, i - 1).end) >= current.end
        )

    return F.filter(spans, lambda current, i: ~is_duplicate(current, i))


def _text_key() -> Column:
    return F.struct(F.xxhash64("text").alias("hash"), F.hash("text").alias("check"))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    # A pattern is null if the surrounding context has too few words.
    patterns = F.array(
        F.expr("try_element_at(before, -1) || ' _'"),
        F.expr(
            "try_element_at(before, -2) || ' ' || try_element_at(before, -1) || ' _'"
        ),
        F.expr("'_ ' || try_element_at(after, 1) || ' ' || try_element_at(after, 2)"),
    )
    return (
        docs.filter(F.col("text").rlike("[0-9_@]"))
        .select(F.col("doc_id").alias("id"), _text_key().alias("text_key"), "text")
        .select(
            "id", "text_key", F.inline(find_matches(F.col("text"), MENTION_PATTERN))
        )
        .filter(F.length("value") >= MIN_MENTION_LENGTH)
        .withColumn(
            "abuts",
            F.col("before").rlike(_NARROW_GAP) | F.col("after").rlike(_NARROW_GAP),
        )
        .withColumn("before", _extract_words(F.right("before", F.lit(_CONTEXT_LENGTH))))
        .withColumn("after", _extract_words(F.left("after", F.lit(_CONTEXT_LENGTH))))
        .select(
            "id",
            "text_key",
            "start",
            "end",
            "abuts",
            F.xxhash64("value").alias("instance"),
            (F.size(find_base_pii_spans(F.col("value"))) > 0).alias("is_seed"),
            F.array_compact(patterns).alias("patterns"),
        )
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    """Count `mentions` per `pattern` and `instance`, for selective patterns with unknown instances."""
    edges = materialize(
        mentions.select("instance", "is_seed", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "instance", "is_seed")
        .agg(F.count("*").alias("mentions"))
    )
    candidates = materialize(
        edges.groupBy("pattern")
        .agg(
            F.count("*").alias("instances"),
            F.sum("mentions").alias("filled"),
            F.bool_and("is_seed").alias("all_known"),
        )
        .filter((F.col("instances") > thresholds.min_support) & ~F.col("all_known"))
        .withColumn(
            "phrase",
            F.xxhash64(*(F.get(_extract_words(F.col("pattern")), i) for i in (0, 1))),
        )
    )
    if candidates.isEmpty():
        return edges.drop("is_seed").limit(0)

    # Count each instance once so duplicate documents can't inflate the selectivity of common words.
    selectivity = F.expr("instances / (instances + greatest(occurrences - filled, 0))")
    selective_patterns = materialize(
        candidates.join(_count_phrases(docs, candidates), "phrase")
        .filter(selectivity >= thresholds.min_selectivity)
        .select("pattern", "occurrences")
    )
    selective_edges = skew_aware_lookup(
        edges, selective_patterns, "pattern", "instance"
    ).filter(F.isnotnull("occurrences"))
    return selective_edges.select("pattern", "instance", "mentions")


def _count_phrases(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count corpus-wide occurrences of each candidate `phrase` (a unigram or bigram hash)."""
    bigrams = bind_once(
        _extract_words(F.col("text")),
        lambda words: F.arrays_zip(words, F.slice(words, 2, F.size(words))),
    )
    phrases = F.array(
        F.xxhash64("word"), F.when(F.isnotnull("next"), F.xxhash64("word", "next"))
    )
    corpus_phrases = (
        docs.filter(F.isnotnull("text"))
        .select(F.inline(bigrams).alias("word", "next"))
        .select(F.explode(phrases).alias("phrase"))
    )
    filtered_phrases = apply_bloom_filter(corpus_phrases, candidates, F.col("phrase"))
    return filtered_phrases.groupBy("phrase").agg(F.count("*").alias("occurrences"))


def _select_trusted_patterns(
    scored_edges: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    # Smooth with one negative pseudo-observation so patterns with few instances aren't overconfident.
    reliability = F.sum("confidence") / (F.count("*") + 1)
    return (
        scored_edges.groupBy("pattern")
        .agg(reliability.alias("reliability"), F.count("confidence").alias("support"))
        .filter(F.col("support") >= thresholds.min_support)
        .filter(F.col("reliability") >= thresholds.min_confidence)
    )


def _find_new_instances(
    scored_edges: DataFrame, patterns: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    meets_coverage = F.col("mentions") >= thresholds.min_coverage * F.col(
        "all_mentions"
    )
    return (
        skew_aware_lookup(
            scored_edges.filter(F.isnull("confidence") & meets_coverage),
            patterns,
            "pattern",
            "instance",
        )
        .groupBy("instance")
        .agg(F.max("reliability").alias("gained"))
        .filter(F.isnotnull("gained"))
    )


def _aggregate_discovered_spans(mentions: DataFrame, instances: DataFrame) -> DataFrame:
    discovered = (
        instances.filter("NOT is_seed").select("instance", "confidence").dropna()
    )
    scored_mentions = skew_aware_lookup(
        mentions, materialize(discovered), "instance", "id"
    )
    pii_mentions = scored_mentions.filter(
        "confidence IS NOT NULL OR (is_seed AND abuts)"
    )
    added_spans = F.collect_set(span(F.col("start"), "identifier", F.col("end"))).alias(
        "added"
    )
    return materialize(pii_mentions.groupBy("text_key").agg(added_spans))
