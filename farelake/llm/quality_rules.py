"""Quality filtering with weak supervision: heuristic rules vote or abstain, and a label model combines the votes.

No labelled data is required. Expectation-maximisation (EM) estimates each rule's accuracy on good and bad documents
from the agreement between rules across the corpus. Documents are filtered on their posterior probability of being
good, so failing a single rule does not necessarily remove a document.
"""

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from farelake.llm.texts import annotate_documents, pack_rows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_PROBABILITY = 0.5

# The most common function words (stop words) in English, French, German, Spanish and Portuguese.
FUNCTION_WORDS = frozenset(
    """the of and to a in is that it for was on are as with be by this from have not
    le la les de des du un une et en que qui dans pour pas sur est au par avec
    der die das und den von zu mit sich auf für ist im dem nicht ein eine als
    el los las y del se por con no una para es al su
    o os e do da em um uma com não dos""".encode().split()
)

SIGNALS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(
        "n_lines",
        "n_finished_lines",
        "n_function_words",
        "n_letter_words",
        "n_stutters",
        "n_top_word",
    ),
    *("n_capitals", "n_punctuation", "n_exclamations"),
)

_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".?!\"')»”。")
# Priors: rule accuracy on (good, bad) documents, the fraction of good documents, and the pseudo-count for each prior.
_PRIOR_ACCURACY = (0.95, 0.5)
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 10
# Cap the estimated accuracy because the rules are not truly independent.
_MAX_ACCURACY = 0.99


@dataclass(frozen=True)
class QualityRule:
    """Labelling function on the ratio ``signal / per``.

    Votes 1 at or beyond the ``good`` threshold, votes -1 at or beyond the ``bad`` threshold, and abstains in between.
    """

    name: str
    signal: str
    per: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the vote as a column. The value is 0 when the rule abstains or the ratio is undefined."""
        scaled_ratio = (try_divide(self.signal, self.per) - self.good) / (
            self.bad - self.good
        )
        return (
            when(scaled_ratio <= 0, 1)
            .when(scaled_ratio >= 1, -1)
            .otherwise(0)
            .cast("tinyint")
        )


RULES = (
    QualityRule("few_symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    QualityRule(
        "light_punctuation", "n_punctuation", "word_chars", good=0.08, bad=0.15
    ),
    QualityRule("words_have_letters", "n_letter_words", "n_words", good=0.9, bad=0.8),
    QualityRule("few_capitals", "n_capitals", "word_chars", good=0.1, bad=0.3),
    QualityRule("few_exclamations", "n_exclamations", "n_words", good=0.03, bad=0.2),
    QualityRule(
        "has_function_words", "n_function_words", "n_words", good=0.15, bad=0.05
    ),
    QualityRule("ordinary_word_length", "word_chars", "n_words", good=7, bad=10),
    QualityRule("finished_lines", "n_finished_lines", "n_lines", good=0.6, bad=0.12),
    QualityRule("few_repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4),
    QualityRule("few_stutters", "n_stutters", "n_words", good=0.05, bad=0.2),
    QualityRule("no_dominant_word", "n_top_word", "n_words", good=0.15, bad=0.3),
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``."""
    ngrams = list(zip(*[words[offset:] for offset in range(REPEAT_WINDOW)]))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    num_covered = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            num_covered += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return num_covered


def _compute_signals(data: bytes) -> tuple[int, ...]:
    def count_chars(chars: str) -> int:
        return len(data) - len(data.translate(None, chars.encode()))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    return (
        len(words),
        len(data.decode(errors="replace")) - count_chars(string.whitespace),
        count_chars("#*$%&|<>"),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        sum(word_counts[word] for word in FUNCTION_WORDS.intersection(word_counts)),
        len(data.translate(None, _NON_LETTER_BYTES).split()),
        sum(map(operator.eq, words, words[1:])),
        max(word_counts.values(), default=0),
        count_chars(string.ascii_uppercase),
        count_chars(string.punctuation),
        data.count(b"!"),
    )


def with_votes(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add the ``SIGNALS`` count columns and a ``votes`` array, one vote per rule. Words are split on ASCII whitespace."""
    signals_df = annotate_documents(
        docs,
        text_column,
        ", ".join(f"{name} long" for name in SIGNALS),
        lambda: _compute_signals,
    )
    return signals_df.withColumn("votes", array(*[rule.vote() for rule in rules]))


@dataclass(frozen=True)
class LabelModel:
    """Generative label model holding the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        num_rules: int,
        tolerance: float = 1e-7,
        max_iter: int = 10_000,
    ) -> "LabelModel":
        """Fit the model to the ``votes`` column using EM, raising if it does not converge within ``max_iter`` steps.

        Only the count of each vote pattern matters, so Spark aggregates them and at most ``3 ** num_rules`` rows are
        collected to the driver.
        """
        pattern_counts = sorted(map(tuple, votes_df.groupBy("votes").count().collect()))
        votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, num_rules
        )
        counts = np.array([count for _, count in pattern_counts], float)
        model = cls(
            _PRIOR_GOOD_SHARE,
            *[np.full(num_rules, accuracy) for accuracy in _PRIOR_ACCURACY],
        )
        posterior = model._posterior(votes)
        for _ in range(max_iter):
            model = cls._most_likely(
                votes, counts * posterior, counts * (1 - posterior)
            )
            prev_posterior = posterior
            posterior = model._posterior(votes)
            if counts @ np.abs(posterior - prev_posterior) <= tolerance * counts.sum():
                return model
        raise ArithmeticError(f"The label model did not settle in {max_iter} steps")

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
    ) -> "LabelModel":
        def smoothed_rate(count, total, prior: float):
            return (count + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)

        acc_good = smoothed_rate(
            good_counts @ (votes > 0), good_counts @ (votes != 0), _PRIOR_ACCURACY[0]
        ).clip(0.5, _MAX_ACCURACY)
        # Constrain each rule to be no worse than chance, which prevents label switching between the two classes.
        acc_bad = smoothed_rate(
            bad_counts @ (votes < 0), bad_counts @ (votes != 0), _PRIOR_ACCURACY[1]
        ).clip(1 - acc_good, _MAX_ACCURACY)
        return cls(
            smoothed_rate(
                good_counts.sum(),
                good_counts.sum() + bad_counts.sum(),
                _PRIOR_GOOD_SHARE,
            ),
            acc_good,
            acc_bad,
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of good and each rule's log-likelihood ratios for positive and negative votes."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        prior, pos_weights, neg_weights = self._log_odds()
        return 1 / (
            1 + np.exp(-(prior + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights))
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good given its votes."""
        prior, pos_weights, neg_weights = self._log_odds()
        log_odds_terms = [
            when(votes[i] > 0, pos_weight).when(votes[i] < 0, neg_weight).otherwise(0.0)
            for i, (pos_weight, neg_weight) in enumerate(
                zip(pos_weights.tolist(), neg_weights.tolist())
            )
        ]
        return 1 / (1 + exp(-sum(log_odds_terms, lit(prior))))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    keep_probability: float = KEEP_PROBABILITY,
    model: LabelModel | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the signal columns, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A document is marked ``base_failed`` and always rejected if it has fewer than 20 words or more than 30% of its
    words are in duplicate 8-grams. Other documents are kept if their probability is at least ``keep_probability``.
    If ``model`` is omitted, one is fitted on all of ``docs``, including duplicate rows. Null or empty text has zero
    counts, receives no votes and is marked ``base_failed``.
    """
    votes_df = with_votes(docs, rules, text_column)
    probability = (model or LabelModel.fit(votes_df, len(rules))).probability(
        col("votes")
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    should_keep = ~base_failed & (probability >= keep_probability)
    return votes_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": should_keep,
        }
    )


def drop_low_quality(
    docs: DataFrame,
    keep_probability: float = KEEP_PROBABILITY,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, preserving the input schema."""
    return (
        assess_quality(pack_rows(docs, None, text_column), RULES, keep_probability)
        .filter("kept")
        .select("row.*")
    )
