"""Detect and redact PII entities and the terms that could re-identify them. Uses only DataFrame functions.

Masking an address does not protect its owner if a rare surname next to it still identifies them. Following the
C-sanitised model of Sánchez and Batet, an entity c has information content IC(c) = -log p(c), of which a term t
discloses PMI(c; t) = log p(c, t) / (p(c) p(t)), with probabilities estimated from document frequencies in the corpus.
A term that discloses nearly all of an entity's information is generalised or removed wherever it occurs.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    exp,
    explode,
    forall,
    greatest,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from farelake.llm.arrays import (
    WIDE_BYTES,
    bind_once,
    find_regex_matches,
    prefix_scan,
    fixed_width_substring,
    encode_fixed_width,
)
from farelake.llm.texts import (
    DOC_KEY_COLUMNS,
    join_findings,
    build_doc_key,
    text_or_empty,
    expand_struct,
)
from farelake.operators.lookups import Lookup, salted_join
from farelake.sources.scratch import materialize_as_parquet

MAX_DISCLOSURE, SMOOTHING = 0.95, 0.5
TERM_KIND = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}+"
_STEM_LENGTH = 3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(total: Column, position: Column) -> Column:
            weighted = substring(reversed_digits, position, 1).cast("int") * (
                2 - position % 2
            )
            return total + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(
            sequence(lit(1), length(reversed_digits)), lit(0), add_digit
        )
        return when(
            length(reversed_digits).between(16, 19), checksum % 10 == 0
        ).otherwise(False)

    return bind_once(reverse(_extract_digits(value)), passes_luhn)


@dataclass(frozen=True)
class Detector:
    """Detects one kind of PII entity.

    ``pattern`` is a Java regex and ``accepts`` validates its matches. ``clue`` is a substring that every match
    contains, used as a prefilter.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    clue: str = ""

    @classmethod
    def of_names(cls, kind: str, names: Sequence[str]) -> "Detector":
        """Create a detector that matches the given names as whole words, ignoring case."""
        alternation = (
            "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
            or "(?!)"
        )
        return cls(
            kind, f"(?iu)(?<!{_TERM_CHARACTER})(?:{alternation})(?!{_TERM_CHARACTER})"
        )

    def spans(self, text: Column) -> Column:
        """Return spans for the leftmost non-overlapping matches that pass validation, with ``[kind]`` as replacement."""
        valid_matches = F.filter(
            find_regex_matches(text, lit(self.pattern)),
            lambda match: self.accepts(match.value),
        )
        spans = transform(
            valid_matches,
            lambda match: _build_span(self.kind, match, lit(f"[{self.kind}]")),
        )
        return when(text.contains(self.clue), spans).otherwise(array())


# Lookbehinds and possessive quantifiers don't change the matches; they keep time linear and the stack flat on long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        clue="+",
    ),
)


def _build_span(kind: str, match: Column, replacement: Column) -> Column:
    offsets = [match[name].alias(name) for name in ("start", "end")]
    return struct(*offsets, lit(kind).alias("kind"), replacement.alias("replacement"))


def _detect_entities(text: Column, detectors: Sequence[Detector]) -> Column:
    return concat(*[detector.spans(text) for detector in detectors])


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _deduplicate_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return distinct rows of ``DOC_KEY_COLUMNS`` and ``text``. If duplicates are few, only their texts are shuffled."""
    keyed_docs = docs.select(
        *build_doc_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    duplicate_keys = Lookup.of(
        keyed_docs.groupBy(*DOC_KEY_COLUMNS)
        .agg(count("*").alias("repeats"))
        .filter("repeats > 1"),
        DOC_KEY_COLUMNS,
    )
    if duplicate_keys.table.isEmpty():
        return keyed_docs
    marked = duplicate_keys.attach(keyed_docs, spark_partition_id())
    return (
        marked.filter("repeats IS NULL")
        .union(marked.filter("repeats IS NOT NULL").distinct())
        .drop("repeats")
    )


def _find_texts_with_entities(
    docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per distinct text that contains PII, with its ``entities``, ``terms`` and number of ``copies``."""

    def build_entity_key(encoded_text: Column, span: Column) -> Column:
        return concat_ws(
            ":",
            span.kind,
            lower(
                translate(
                    fixed_width_substring(encoded_text, span.start, span.end),
                    " ()-",
                    "",
                )
            ),
        )

    text = col("text")
    docs_with_entities = expand_struct(
        docs, struct(_detect_entities(text, detectors).alias("spans"))
    ).filter(size("spans") > 0)
    texts = docs_with_entities.groupBy("text_hash", "text", "spans").agg(
        count("*").alias("copies")
    )
    entities = array_distinct(
        bind_once(
            encode_fixed_width(text),
            lambda encoded_text: transform(
                "spans", lambda span: build_entity_key(encoded_text, span)
            ),
        )
    )
    return texts.select(
        "text_hash",
        "copies",
        entities.alias("entities"),
        _extract_terms(text).alias("terms"),
    )


def _count_co_occurrences(
    texts: DataFrame, vocabulary: DataFrame, max_doc_freq: Column
) -> DataFrame:
    """Return the document counts ``with_entity``, ``with_term`` and ``with_both`` for co-occurring terms and entities.

    ``max_doc_freq`` is an expression over ``with_entity``; terms with a higher document frequency are not paired.
    Entities that occur in the same set of texts have identical counts and are paired as one group, which keeps texts
    with long entity lists cheap to process.
    """
    mentions = texts.select("text_hash", "copies", explode("entities").alias("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), bit_xor("text_hash").alias("text_set")
    )
    entity_groups = materialize_as_parquet(
        salted_join(mentions, entity_stats, ["entity"], "text_hash")
        .drop("entity")
        .distinct(),
        "entities",
    )
    freq_limits = entity_groups.groupBy("text_hash").agg(
        F.max(max_doc_freq).alias("commonest")
    )
    term = explode("terms").alias("term")
    text_terms = texts.join(freq_limits, "text_hash").select(
        "text_hash", "commonest", term
    )
    rare_terms = salted_join(
        text_terms, vocabulary, ["term"], "text_hash", texts.select(term)
    ).filter("with_term <= commonest")
    return (
        rare_terms.join(entity_groups, "text_hash")
        .filter(col("with_term") <= max_doc_freq)
        .groupBy("text_set", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"))
    )


def find_disclosing_terms(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = MAX_DISCLOSURE,
    smoothing: float = SMOOTHING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each lowercase ``term`` whose ``disclosure`` (PMI / IC) is at least ``max_disclosure`` for some entity.

    A term and an entity co-occur in every document that contains both, at any distance, and one document is enough.
    To discount chance co-occurrences, the term's document frequency is increased by ``smoothing`` times the fraction
    of the entity's documents that lack the term. The effect shrinks as counts grow, and is zero if the entity never
    occurs without the term. The ``replacement`` is the term's stem plus an asterisk if the stem's information content
    is below the disclosure limit, and empty otherwise. An entity present in every document has nothing to disclose.
    """
    distinct_docs = _deduplicate_documents(docs, id_column, text_column)
    num_docs = lit(float(distinct_docs.count()))
    texts = materialize_as_parquet(
        _find_texts_with_entities(distinct_docs, detectors), "mentions"
    )
    terms = distinct_docs.select(explode(_extract_terms(col("text"))).alias("term"))
    vocabulary = materialize_as_parquet(
        terms.groupBy("term").agg(count("*").alias("with_term")), "vocabulary"
    )
    entity_ic = log(num_docs / col("with_entity"))
    # A more frequent term cannot reach the threshold, even if it occurs in every document that contains the entity.
    max_doc_freq = ceil(col("with_entity") * exp((1 - max_disclosure) * entity_ic))
    co_occurrences = _count_co_occurrences(texts, vocabulary, max_doc_freq)
    smoothed_doc_freq = col("with_term") + smoothing * (
        1 - col("with_both") / col("with_entity")
    )
    disclosure = try_divide(
        entity_ic + log(col("with_both") / smoothed_doc_freq), entity_ic
    )
    stem = substring("term", 1, _STEM_LENGTH).alias("stem")
    disclosing_terms = (
        co_occurrences.filter(disclosure >= max_disclosure)
        .groupBy("term", stem)
        .agg(
            F.max(disclosure).alias("disclosure"),
            (F.min(entity_ic) * max_disclosure).alias("allowed"),
        )
    )
    disclosing_terms = materialize_as_parquet(disclosing_terms, "risky")
    # A stem occurs in at least as many documents as its most frequent term, so this is an upper bound on its IC.
    stems = vocabulary.groupBy(stem).agg(
        log(num_docs / F.max("with_term")).alias("stem_information")
    )
    is_stem_safe = (length("term") > _STEM_LENGTH) & (
        col("stem_information") < col("allowed")
    )
    replacement = (
        when(is_stem_safe, concat("stem", lit("*"))).otherwise("").alias("replacement")
    )
    return salted_join(disclosing_terms, stems, ["stem"], "term").select(
        "term", "disclosure", replacement
    )


def _find_term_spans(text: Column, replacements: Column) -> Column:
    def match_terms(replacement_map: Column) -> Column:
        spans = transform(
            find_regex_matches(text, lit(_TERM_PATTERN)),
            lambda match: _build_span(
                TERM_KIND, match, try_element_at(replacement_map, lower(match.value))
            ),
        )
        return F.filter(spans, lambda span: span.replacement.isNotNull())

    return when(
        replacements.isNotNull(), bind_once(str_to_map(replacements), match_terms)
    ).otherwise(array())


def _append_uncovered_terms(entities: Column, terms: Column) -> Column:
    """Return the entity spans followed by the term spans, omitting terms already masked by an enclosing entity."""

    def add_sort_key(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (span.kind == TERM_KIND).alias("is_term"),
            span.alias("span"),
        )

    def find_uncovered_terms(sorted_spans: Column) -> Column:
        def filter_terms(prefix_max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (span.kind == TERM_KIND)
                & (span.end > prefix_max_ends[i]),
            )

        return bind_once(
            prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b)), filter_terms
        )

    def combine_spans(entity_spans: Column, term_spans: Column) -> Column:
        sorted_spans = sort_array(
            transform(concat(entity_spans, term_spans), add_sort_key)
        )["span"]
        return when(
            size(term_spans) > 0,
            concat(entity_spans, bind_once(sorted_spans, find_uncovered_terms)),
        ).otherwise(entity_spans)

    return bind_once(
        entities,
        lambda entity_spans: bind_once(
            terms, lambda term_spans: combine_spans(entity_spans, term_spans)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace all text covered by the spans. Where spans overlap, only the first span's replacement is inserted."""

    def build_redacted_text(
        encoded_text: Column, sorted_spans: Column, prefix_max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                fixed_width_substring(encoded_text, prefix_max_ends[i], span.start),
                span.replacement,
            )
            return when(span.start >= prefix_max_ends[i], segment)

        suffix = fixed_width_substring(
            encoded_text,
            element_at(prefix_max_ends, -1),
            (length(encoded_text) / WIDE_BYTES).cast("int"),
        )
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends_expr = prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b))
        return bind_once(
            encode_fixed_width(text),
            lambda encoded_text: bind_once(
                max_ends_expr,
                lambda prefix_max_ends: build_redacted_text(
                    encoded_text, sorted_spans, prefix_max_ends
                ),
            ),
        )

    return when(
        size(spans) > 0, bind_once(sort_array(spans), replace_sorted_spans)
    ).otherwise(text)


def sanitise(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    terms: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` ``(start, end, kind, replacement)`` and ``sanitised_text``, in which those spans are replaced.

    Offsets are in code points, with exclusive ends. Spans are grouped by detector, followed by ``term`` spans, and
    sorted by start within each group. Spans of different kinds may overlap, but a term fully contained in an entity
    gets no span of its own. ``terms`` is the output of ``find_disclosing_terms`` and is computed from ``docs`` by
    default. A null or empty text has no spans and an empty sanitised text. Duplicate rows are preserved in the output
    but counted only once in the statistics. IDs may be null.
    """
    if terms is None:
        terms = find_disclosing_terms(
            docs, detectors, id_column=id_column, text_column=text_column
        )
    text = text_or_empty(text_column)
    doc_terms = docs.select(*build_doc_key(id_column, text_column), text.alias("text"))
    doc_terms = doc_terms.select(
        *DOC_KEY_COLUMNS, explode(_extract_terms(col("text"))).alias("term")
    )
    matched_terms = (
        Lookup.of(terms.select("term", "replacement"), ["term"])
        .attach(doc_terms, "id")
        .filter("replacement IS NOT NULL")
    )
    replacements_agg = array_join(
        collect_set(concat_ws(":", "term", "replacement")), ","
    ).alias("replacements")
    marked, replacements_column = join_findings(
        docs,
        matched_terms.groupBy(*DOC_KEY_COLUMNS).agg(replacements_agg),
        id_column,
        text_column,
    )
    spans = _append_uncovered_terms(
        _detect_entities(text, detectors),
        _find_term_spans(text, col(replacements_column)),
    )
    docs_with_spans = expand_struct(marked, struct(spans.alias("pii_spans"))).drop(
        replacements_column
    )
    return docs_with_spans.withColumn(
        "sanitised_text", replace_spans(text, col("pii_spans"))
    )
