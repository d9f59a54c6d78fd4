"""License detection with prioritised regex rules. Uses only DataFrame functions and requires no shuffle.

Each text is tokenized into lowercase words, and a rule's regex runs only if its keyword is among them. Detections
contained in another detection are suppressed, and remaining overlaps are resolved in favour of the higher priority.
"""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from farelake.llm.arrays import bind_once, find_regex_matches, prefix_scan
from farelake.llm.license_rules import RULES, LicenseRule
from farelake.llm.texts import text_or_empty, expand_struct

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<label:string,keyword:string,pattern:string,priority:int,is_base:boolean,rank:int>>"


def _build_rules_array(rules: Sequence[LicenseRule]) -> Column:
    """Return the rules as a literal array, ranked by priority and then list order. Patterns match whole words only."""
    ranked_rules = enumerate(sorted(rules, key=lambda rule: -rule.priority))
    entries = [
        {**rule._asdict(), "pattern": f" (?:{rule.pattern})(?= )", "rank": rank}
        for rank, rule in ranked_rules
    ]
    return from_json(lit(json.dumps(entries)), _RULES_SCHEMA)


def _word_count(spaced: Column) -> Column:
    return octet_length(spaced) - octet_length(replace(spaced, lit(" ")))


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules that pass the keyword prefilter, sorted by start, descending length and rank."""

    def apply_rule(spaced: Column, rule: Column) -> Column:
        def build_detection(match: Column) -> Column:
            sort_keys = [
                match.start.alias("start"),
                (-match.end).alias("minus_end"),
                rule.rank.alias("rank"),
            ]
            rule_fields = [
                rule[name].alias(name) for name in ("label", "priority", "is_base")
            ]
            return struct(*sort_keys, match.end.alias("end"), *rule_fields)

        return transform(
            find_regex_matches(spaced, rule.pattern, _word_count), build_detection
        )

    def apply_rules(candidate_rules: Column) -> Column:
        spaced_words = concat(lit(" "), array_join(words, " "), lit(" "))
        detections = bind_once(
            spaced_words,
            lambda spaced: flatten(
                transform(candidate_rules, lambda rule: apply_rule(spaced, rule))
            ),
        )
        return when(size(candidate_rules) > 0, sort_array(detections)).otherwise(
            array()
        )

    def prefilter_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _build_rules_array(rules),
            lambda rule: array_contains(matched_keywords, rule.keyword),
        )
        return when(size(matched_keywords) > 0, candidate_rules).otherwise(array())

    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    return bind_once(
        bind_once(array_intersect(words, keywords), prefilter_rules), apply_rules
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Drop detections contained in another, then those that overlap a better-ranked detection."""

    def drop_contained(prefix_max_ends: Column) -> Column:
        return F.filter(
            detections, lambda detection, i: detection.end > prefix_max_ends[i]
        )

    def drop_outranked(candidates: Column) -> Column:
        def is_outranked(detection: Column, i: Column) -> Column:
            # Starts and ends are now strictly increasing, so a detection of n words overlaps fewer than n on each side.
            length = detection.end - detection.start
            neighbours = F.slice(
                candidates, greatest(i - length, lit(0)) + 1, 2 * length + 1
            )
            return exists(
                neighbours,
                lambda other: (other.rank < detection.rank)
                & _spans_overlap(other, detection),
            )

        return F.filter(candidates, lambda detection, i: ~is_outranked(detection, i))

    return bind_once(
        bind_once(
            prefix_scan(detections["end"], lambda a, b: greatest(a, b)), drop_contained
        ),
        drop_outranked,
    )


def _spans_overlap(first: Column, second: Column) -> Column:
    return (first.start < second.end) & (second.start < first.end)


def _format_detections(detections: Column) -> Column:
    labelled = F.filter(detections, lambda detection: detection.label.isNotNull())
    return transform(
        labelled, lambda detection: detection.dropFields("minus_end", "rank", "is_base")
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Scan for licenses and add ``n_words``, ``detections``, ``base_detections``, ``labels`` and ``score`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters. A detection is ``(start, end, label,
    priority)``, with zero-based word offsets and an exclusive end. ``detections`` holds the matches left after overlap
    resolution, and ``base_detections`` holds all base rule matches, which are never suppressed. ``labels`` holds the
    sorted distinct labels of both. ``score`` is their maximum priority divided by 100, or 0 if both are empty.

    A null or empty text has no words or detections. If two rules match the same words, the higher priority wins,
    with ties broken by list order. Rows are scanned independently, including duplicates.
    """

    def build_summary(
        words: Column, resolved_detections: Column, base_detections: Column
    ) -> Column:
        all_detections = concat(resolved_detections, base_detections)
        return struct(
            size(words).cast("long").alias("n_words"),
            resolved_detections.alias("detections"),
            base_detections.alias("base_detections"),
            sort_array(array_distinct(all_detections["label"])).alias("labels"),
            (coalesce(array_max(all_detections["priority"]), lit(0)) / 100).alias(
                "score"
            ),
        )

    def scan_words(words: Column) -> Column:
        def summarise_detections(detections: Column) -> Column:
            detection_arrays = array(
                _format_detections(_resolve_overlaps(detections)),
                _format_detections(
                    F.filter(detections, lambda detection: detection.is_base)
                ),
            )
            return bind_once(
                detection_arrays,
                lambda arrays: build_summary(words, arrays[0], arrays[1]),
            )

        return bind_once(_detect_licenses(words, rules), summarise_detections)

    lowercase_text = translate(
        text_or_empty(text_column), ascii_uppercase, ascii_lowercase
    )
    return expand_struct(
        docs,
        bind_once(
            regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0), scan_words
        ),
    )
