"""Detect secrets in text: matches of known patterns, and other strings that look random.

Two first-order character Markov models, one for random strings and one for ordinary identifiers,
are fitted on labelled samples. A long token is reported when its per-character log-likelihood ratio
reaches a threshold. Training is an aggregation and scanning is a single column expression, so
neither runs Python on the executors.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    position,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import text_or_empty
from riskloom.llm.expressions import (
    let,
    find_matches,
    merged_spans,
    replace_spans,
    running_maxima,
    running_sums,
)

RANDOM_KIND = "random"
MIN_TOKEN_LENGTH = 16
# In nats per character: on average, each must be about twice as likely under the random model.
MIN_SCORE = 0.7

# Token alphabet. State 0 is the start of a token, and these characters map to states 1 onwards.
_ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_STATE_COUNT = len(_ALPHABET) + 1
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Matches words, camelCase, snake_case, kebab-case and paths. A part may end in a short number.
_WORD_LIKE_PATTERN = (
    "^(?:[A-Z]?+[a-z]{2,}+[0-9]{0,2}+[/_-]*+|[A-Z]{2,}+(?:[/_-]++|$))++$"
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0

    def secrets(self, text: Column) -> Column:
        """Extract the secret values that this pattern matches in ``text``."""
        values = find_matches(text, self.pattern, self.group)
        return F.filter(values, lambda value: length(value) >= self.min_length)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}", min_length=16),
    SecretPattern("hex", "[0-9a-f]{32,}", min_length=32),
)
_GENERIC_TOKEN_PATTERN = SecretPattern(
    RANDOM_KIND,
    f"{_TOKEN_CHAR_PATTERN}{{{MIN_TOKEN_LENGTH},}}+={{0,2}}",
    MIN_TOKEN_LENGTH,
)


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratios (random over ordinary) for every state transition."""

    log_ratios: np.ndarray

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio, in nats per character."""
        ratios = lit(self.log_ratios.ravel())
        total = aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )
        return try_divide(total, length(token))


def fit_character_models(
    samples: DataFrame, random_smoothing: float = 0.8
) -> CharacterModels:
    """Fit both models on ``samples``, which has the columns ``token`` and ``is_secret``.

    Each model is interpolated with a uniform distribution. Secrets use more alphabets than any
    sample covers, so the random model's uniform weight is at least ``random_smoothing``. Null tokens
    and labels are ignored, duplicate rows count each time, and a model without samples is uniform.
    """
    transitions = samples.select(
        "is_secret", explode(_transition_indices(col("token"))).alias("step")
    )
    counts = np.zeros((2, _STATE_COUNT * _STATE_COUNT))
    for is_secret, transition, count in (
        transitions.dropna().groupBy("is_secret", "step").count().collect()
    ):
        counts[int(is_secret), transition] = count
    ordinary_counts, random_counts = counts.reshape(2, _STATE_COUNT, _STATE_COUNT)
    return CharacterModels(
        np.log(
            _smoothed_transition_probabilities(random_counts, random_smoothing)
            / _smoothed_transition_probabilities(ordinary_counts, 0.1)
        )
    )


def label_tokens(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Build samples for ``fit_character_models`` from the texts of at most ``max_documents`` ids.

    Values matched by the known patterns are labelled as secrets, and tokens of eight or more
    characters that look like words or identifiers as ordinary. Tokens are deduplicated.
    """
    ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(broadcast(ids), "doc_id", "left_semi")

    def attach_label(tokens: Column, is_secret: bool) -> Column:
        return transform(
            tokens,
            lambda token: struct(
                token.alias("token"), lit(is_secret).alias("is_secret")
            ),
        )

    secret_tokens = (
        attach_label(pattern.secrets(text_or_empty()), True)
        for pattern in SECRET_PATTERNS
    )
    generic_tokens = attach_label(
        find_matches(text_or_empty(), _TOKEN_CHAR_PATTERN + "{8,}"), False
    )
    return (
        sample.select(inline(concat(*secret_tokens, generic_tokens)))
        .groupBy("token")
        .agg(F.max("is_secret").alias("is_secret"))
        .filter(col("is_secret") | col("token").rlike(_WORD_LIKE_PATTERN))
    )


def secret_spans(
    text: Column, models: CharacterModels, min_score: float = MIN_SCORE
) -> Column:
    """Return secrets as structs of ``kind``, ``start``, ``end``, ``value_start`` and ``score``.

    Offsets are in code points, end exclusive. A known pattern's span covers its whole match, and
    the secret itself begins at ``value_start``. Tokens of at least ``MIN_TOKEN_LENGTH`` characters
    that contain a letter and score at least ``min_score`` are added as ``random``, unless a known
    pattern covers them. Spans are sorted by start, then in the order of ``SECRET_PATTERNS``.
    """

    def find_pattern_spans(rank: int, secret_pattern: SecretPattern) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            value = (
                regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
                if secret_pattern.group
                else match
            )
            return struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                lit(secret_pattern.kind).alias("kind"),
                end.alias("end"),
                (end - length(value)).alias("value_start"),
                value.alias("value"),
            )

        spans = let(
            find_matches(text, secret_pattern.pattern),
            lambda matches: zip_with(
                matches,
                _match_end_offsets(text, secret_pattern.pattern, matches),
                build_span,
            ),
        )
        return F.filter(
            spans, lambda span: length(span["value"]) >= secret_pattern.min_length
        )

    def drop_covered_tokens(sorted_spans: Column) -> Column:
        # Generic tokens do not overlap, so only a known pattern can extend past a later token's start.
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            is_uncovered = span["end"] > coalesce(prev_max_end, lit(0))
            return (span["kind"] != RANDOM_KIND) | (
                is_uncovered & span["value"].rlike("[A-Za-z]")
            )

        return let(
            running_maxima(sorted_spans["end"]),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    def score_span(span: Column) -> Column:
        span_fields = (
            span[field].alias(field)
            for field in ("kind", "start", "end", "value_start")
        )
        return struct(*span_fields, models.score(span["value"]).alias("score"))

    candidates = concat(
        *(
            find_pattern_spans(rank, pattern)
            for rank, pattern in enumerate([*SECRET_PATTERNS, _GENERIC_TOKEN_PATTERN])
        )
    )
    spans = transform(let(sort_array(candidates), drop_covered_tokens), score_span)
    return F.filter(
        spans, lambda span: (span["kind"] != RANDOM_KIND) | (span["score"] >= min_score)
    )


def scan_secrets(
    docs: DataFrame, models: CharacterModels, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``. Null and empty texts have no spans."""
    return docs.select(
        "doc_id", secret_spans(text_or_empty(), models, min_score).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    models: CharacterModels,
    min_score: float = MIN_SCORE,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value in the corpus with ``placeholder``. A null text stays null."""
    value_spans = transform(
        secret_spans(text_or_empty(), models, min_score),
        lambda span: struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    redacted = replace_spans(col("text"), let(value_spans, merged_spans), placeholder)
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _transition_indices(token: Column) -> Column:
    """Return the flat index of each transition. A character outside the alphabet resets the chain."""
    states = transform(
        find_matches(token, "(?s)."), lambda char: position(char, lit(_ALPHABET))
    )
    return let(
        states,
        lambda path: transform(
            path,
            lambda state, i: coalesce(get(path, i - 1), lit(0)) * _STATE_COUNT + state,
        ),
    )


def _smoothed_transition_probabilities(
    counts: np.ndarray, uniform_weight: float
) -> np.ndarray:
    """Estimate transition probabilities, backing off to unigram frequencies for rare states."""
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _STATE_COUNT)
    backoff_probs = (counts + _STATE_COUNT * unigram_probs) / (
        counts.sum(axis=1, keepdims=True) + _STATE_COUNT
    )
    return uniform_weight / _STATE_COUNT + (1 - uniform_weight) * backoff_probs


def _match_end_offsets(text: Column, pattern: str, matches: Column) -> Column:
    """Compute each match's end offset as the cumulative length of the matches and gaps so far."""
    gaps = F.slice(split(text, pattern), 1, size(matches))
    lengths = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    return when(size(matches) > 0, running_sums(lengths)).otherwise(array())
