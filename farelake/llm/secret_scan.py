"""Secret scanning using fixed regex patterns and Zstandard-based detection of random strings in sensitive contexts.

A candidate's cost is the number of bytes it adds when compressed after its surrounding text, using a dictionary of
the most common identifiers in the corpus. Identifiers and placeholders have a low cost because they match known
content. The novelty score is this cost divided by the larger of the reversed candidate's cost and its entropy. A
random string costs the same in both directions and no less than its entropy, so it scores about 1. Unseen words
also score about 1, so the score of a word-like candidate is capped by its average character bigram cost, estimated
from known words.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import itemgetter
from string import ascii_lowercase

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode, lit, regexp_extract_all

from farelake.llm.texts import annotate_documents, text_or_empty

BASE_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"
MIN_NOVELTY, DICTIONARY_WORDS = 0.85, 4096

# Words that commonly appear in identifiers and placeholders in code and configuration.
CODE_WORDS = """access account admin api application auth authentication authorization bearer cache certificate
change client config configuration connection context create credential credentials current data database default
development dummy enabled encrypted endpoint environ environment error example expiration expired factory field
file from generate get handler hash header here identifier insert invalid key length local manager message name
none null object options parameter password path placeholder private production provider public redacted refresh
replace request required reset resource response sample secret security server service session settings signature
storage store string test timeout token type undefined update user username validate validator value variable
your""".split()

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

_SYMBOLS = "+/_~!@#$%^&*-"
_CANDIDATE_PATTERN = re.compile(f"[A-Za-z0-9{_SYMBOLS}]{{12,}}")
# A line break may be indented, or escaped as in a JSON string.
_LINE_BREAK = r"(?:[ \t]*+(?:[\r\n]|\\[rn]))+[ \t]*+"
_JOINT = rf"={{0,2}}(?:\.|{_LINE_BREAK})"
_SHORT_PART = f"[A-Za-z0-9{_SYMBOLS}]{{1,11}}+"
# Matches the text allowed between two candidates that belong to the same secret.
_CONTINUATION_PATTERN = re.compile(f"(?>{_JOINT})(?:{_SHORT_PART}{_JOINT})*+")
# The last line of a Base64 block may be too short to score, so it inherits the result of the previous line.
_BASE64 = "[A-Za-z0-9+/]"
_PADDED_BASE64 = rf"(?:{_BASE64}{{4}})*+(?:{_BASE64}{{2}}==|{_BASE64}{{3}}=)(?!\S)"
_PEM_LAST_LINE_PATTERN = re.compile(
    f"{_LINE_BREAK}(?:{_BASE64}++=*(?={_LINE_BREAK}-----END)|{_PADDED_BASE64})"
)
# Matches the start of a private key block and its header lines, which can exceed the keyword lookbehind window.
_PRIVATE_KEY_HEADER_PATTERN = re.compile(
    rf"PRIVATE KEY(?: BLOCK)?-----(?:{_LINE_BREAK}[A-Za-z-]++: [^\r\n\\]*+)*+"
)
_SENSITIVE_CONTEXT_PATTERN = re.compile(
    r"pass(?:w|phrase|\b)|pwd|secret|token|key|credential|auth|bearer|signature|://\S+:\Z"
)
# Token prefixes used by well-known services.
_SERVICE_PREFIX_PATTERN = re.compile(
    r"gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_(?:live|test)_|sk-|AIza|ASIA|npm_|hf_"
)
_ALPHABETS = [
    (re.compile(pattern), size)
    for pattern, size in (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10))
]
_PLAIN_WORDS_PATTERN = re.compile(
    r"(?:[\W_]*+[A-Z]?[a-z]{3,}+)++[\W_]*|[^A-Z0-9]++|[^a-z0-9]++"
)
_ANY_HEX_PATTERN = re.compile(r"[0-9A-Fa-f-]+")
_CUE_REACH, _CONTEXT_REACH = 48, 512
# Zstandard stores very short input uncompressed. Prepending this prefix ensures that it always compresses.
_COMPRESSION_PRIMER = " ".join(CODE_WORDS[::3]).encode()

Finding = tuple[str, int, int, float | None]


def find_common_identifiers(
    docs: DataFrame, limit: int = DICTIONARY_WORDS, text_column: str = "text"
) -> list[str]:
    """Return the top ``limit`` words and identifier parts by document frequency, most frequent last.

    Terms contain only letters, all lowercase after the first, so a secret that leaked into many documents does not
    end up in the compression dictionary.
    """
    terms = regexp_extract_all(
        text_or_empty(text_column), lit("[A-Za-z][a-z]{3,23}"), 0
    )
    doc_freq_df = (
        docs.select(explode(array_distinct(terms)).alias("part"))
        .groupBy("part")
        .count()
    )
    return [
        row.part
        for row in reversed(
            doc_freq_df.orderBy(desc("count"), "part").limit(limit).collect()
        )
    ]


def _entropy_bytes(candidate: str) -> float:
    """Return the entropy in bytes of a random string with the same length and character classes."""
    alphabet_size = sum(
        size for pattern, size in _ALPHABETS if pattern.search(candidate)
    ) or len(_SYMBOLS)
    return (
        len(candidate)
        * math.log2(
            min(alphabet_size, 16)
            if _ANY_HEX_PATTERN.fullmatch(candidate)
            else alphabet_size
        )
        / 8
    )


def _compute_bigram_costs(words: Sequence[str]) -> dict[tuple[str, str], float]:
    """Estimate the negative log-probability of each letter given the previous letter or a leading space.

    Costs are scaled so that a uniformly random letter costs 1.
    """
    bigram_counts = Counter(
        bigram for word in words for bigram in pairwise(f" {word.lower()}")
    )
    prefix_counts = Counter(first for first, _ in bigram_counts.elements())
    alphabet_size = len(ascii_lowercase)
    return {
        (first, second): math.log(
            (prefix_counts[first] + alphabet_size / 2)
            / (bigram_counts[first, second] + 1 / 2),
            alphabet_size,
        )
        for first in f" {ascii_lowercase}"
        for second in ascii_lowercase
    }


def _find_sensitive_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of candidates that follow a sensitive keyword, have a service prefix, or continue such a candidate."""
    header_ends = [
        0,
        *(match.end() for match in _PRIVATE_KEY_HEADER_PATTERN.finditer(text)),
    ]
    previous_end, in_sensitive_context = 0, False
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if (
            header_end := header_ends[bisect_right(header_ends, start) - 1]
        ) and header_end >= previous_end:
            previous_end = header_end
            in_sensitive_context = True
        # Skip the "n" of an escaped newline, which is not part of the next line.
        line_start = start + text.startswith("\\n", start - 1)
        if in_sensitive_context and _CONTINUATION_PATTERN.fullmatch(
            text, previous_end, line_start
        ):
            start = line_start
        else:
            preceding_text = text[max(start - _CUE_REACH, 0) : start].lower()
            in_sensitive_context = bool(
                _SENSITIVE_CONTEXT_PATTERN.search(preceding_text)
                or _SERVICE_PREFIX_PATTERN.match(text, start)
            )
        previous_end = end
        if in_sensitive_context:
            yield start, end


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float):
        case_variants = [
            convert_case(word)
            for convert_case in (str.upper, str.title, str.lower)
            for word in CODE_WORDS
        ]
        dict_content = "_".join(
            [*identifiers, *case_variants, "0123456789abcdefghijklmnopqrstuvwxyz"]
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compress = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        ).compress
        self.letter_costs = [
            _compute_bigram_costs(words) for words in (CODE_WORDS, identifiers)
        ]
        self.min_novelty = min_novelty

    def novelty(self, text: str, start: int, end: int) -> float:
        """Score how incompressible ``text[start:end]`` is.

        Nearby copies of the candidate are removed from the context, since they would make it look compressible.
        """
        candidate = text[start:end]
        surrounding_text = (
            text[max(start - _CONTEXT_REACH, 0) : start]
            + text[end : end + _CONTEXT_REACH]
        )
        context = _COMPRESSION_PRIMER + surrounding_text.replace(candidate, "").encode()
        baseline_size, forward_size, reversed_size = (
            len(self.compress(context + suffix.encode()))
            for suffix in ("", candidate, candidate[::-1])
        )
        novelty = (forward_size - baseline_size) / max(
            reversed_size - baseline_size, _entropy_bytes(candidate)
        )
        words = (
            re.findall("[A-Z]?[a-z]+|[A-Z]+", candidate)
            if _PLAIN_WORDS_PATTERN.fullmatch(candidate)
            else []
        )
        if bigrams := [
            bigram for word in words for bigram in pairwise(f" {word.lower()}")
        ]:
            return min(
                novelty,
                *(
                    sum(costs[bigram] for bigram in bigrams) / len(bigrams)
                    for costs in self.letter_costs
                ),
            )
        return novelty

    def _novel(self, text: str, base_findings: list[Finding]) -> Iterator[Finding]:
        starts = [start for _, start, _, _ in base_findings]
        max_ends = [0, *accumulate((end for _, _, end, _ in base_findings), max)]

        def overlaps_base(start: int, end: int) -> bool:
            return max_ends[bisect_right(starts, end - 1)] > start

        reported_end = 0
        candidates = [
            span
            for span in _find_sensitive_candidates(text)
            if not overlaps_base(*span)
        ]
        for i, (start, end) in enumerate(candidates):
            if start < reported_end:
                continue
            novelty = self.novelty(text, start, end)
            # If a segment of a dot-separated token is below the threshold, rescore it with each adjacent segment.
            for left, right in pairwise(candidates[max(i - 1, 0) : i + 2]):
                if (
                    novelty < self.min_novelty
                    and right[0] == left[1] + 1
                    and text[left[1]] == "."
                ):
                    novelty = max(novelty, self.novelty(text, left[0], right[1]))
            if novelty >= self.min_novelty:
                if (
                    last_line := _PEM_LAST_LINE_PATTERN.match(text, end)
                ) and not overlaps_base(*last_line.span()):
                    reported_end = end = last_line.end()
                yield NOVEL_KIND, start, end, novelty

    def scan(self, text: str) -> list[Finding]:
        """Return all findings sorted by start offset, with ties in ``BASE_KINDS`` order."""
        assignments = (
            match for match in _ASSIGNMENT_PATTERN.finditer(text) if len(match[1]) >= 12
        )
        matches_by_kind = zip(
            BASE_KINDS,
            (
                assignments,
                _AWS_ACCESS_KEY_PATTERN.finditer(text),
                _HEX_PATTERN.finditer(text),
            ),
        )
        base_findings = sorted(
            (
                (kind, *match.span(), None)
                for kind, matches in matches_by_kind
                for match in matches
            ),
            key=itemgetter(1),
        )
        return sorted(
            [*base_findings, *self._novel(text, base_findings)], key=itemgetter(1)
        )


def find_secrets(
    docs: DataFrame,
    min_novelty: float = MIN_NOVELTY,
    identifiers: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end, novelty)`` spans, sorted by start offset.

    Offsets are in code points and ``end`` is exclusive. Regex patterns detect ``assign`` (a password, secret, token
    or API key assigned a value of 12 or more characters; the span covers the whole assignment), ``access`` (AWS
    access key IDs) and ``hex`` (16 or more hex digits). A ``novel`` span overlaps none of these, follows a sensitive
    keyword or has a known service prefix, and scores at least ``min_novelty``. The sensitive context propagates
    across dots and line breaks, so later segments of a token and later lines of a key are also reported.
    ``identifiers`` seed the compression dictionary and default to the most common identifiers in ``docs``.

    Null or empty text yields no spans. Every row, including duplicates, is scanned within its own partition.
    """
    identifiers = (
        find_common_identifiers(docs, text_column=text_column)
        if identifiers is None
        else list(identifiers)
    )

    def make_annotator():
        scanner = SecretScanner(identifiers, min_novelty)
        return lambda data: (scanner.scan(data.decode(errors="replace")),)

    return annotate_documents(
        docs,
        text_column,
        "secrets array<struct<kind:string,start:int,end:int,novelty:double>>",
        make_annotator,
    )
