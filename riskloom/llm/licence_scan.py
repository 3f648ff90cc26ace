"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression with an elastic-net penalty predicts the licence family from word
unigrams and bigrams. It is trained on augmented copies of the templates, with corpus paragraphs as
the *unknown* class. The probability of that class is calibrated on held-out examples (Platt
scaling). The fitted model is compiled into column expressions, so a scan is a single pass over the
texts, with no Python UDFs and no shuffle.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import text_or_empty
from riskloom.llm.expressions import indices, is_in_set, let, find_matches
from riskloom.llm.licence_templates import (
    STOP_WORDS,
    HARD_NEGATIVES,
    SYNONYMS,
    TEMPLATES,
)
from riskloom.llm.logistic import fit_logistic
from riskloom.operators.frames import global_row_number
from riskloom.sources.scratch import cut_lineage

UNKNOWN = "unknown"
LINE_BREAK = "\n"

_COPIES_PER_TEMPLATE = 40
_WORD_DROPOUT_PERCENT = 8
_CALIBRATION_INTERVAL = 4
# A paragraph may match a fragment of a template, provided that they share this many bigrams.
_MIN_FRAGMENT_BIGRAMS = 10


@dataclass(frozen=True)
class LicenceModel:
    """Linear model of each family's log-odds against *unknown*, with templates for confirmation.

    ``weights`` holds only the n-grams with non-zero weights after regularisation. ``calibration``
    is the slope and intercept that convert the log-odds of any licence into a probability.
    """

    templates: Mapping[str, Sequence[str]]
    intercepts: list[float]
    weights: dict[str, list[float]]
    calibration: tuple[float, float]

    def has_evidence(self, words: Column) -> Column:
        """Check whether any word is in the model's vocabulary, ignoring stop words.

        False only if the words contain none of the model's n-grams, and so are certainly unknown.
        """
        vocabulary = {word for ngram in self.weights for word in ngram.split()} - {
            *STOP_WORDS
        }
        vocabulary |= {
            word for word, canonical in SYNONYMS.items() if canonical in vocabulary
        }
        return exists(words, lambda word: is_in_set(word, vocabulary))

    def log_odds(self, words: Column) -> Column:
        """Return an array with the log-odds of each family, in the order of ``templates``."""
        weights = _typed_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            F.filter(_ngrams(words), lambda ngram: is_in_set(ngram, self.weights)),
            _typed_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def verdict(self, words: Column) -> Column:
        """Predict the most likely licence family.

        Returns a struct of the ``family``, its ``probability``, and the ``unknown`` probability.
        """
        slope, intercept = self.calibration

        def predict_family(log_odds: Column) -> Column:
            best_position = array_position(log_odds, array_max(log_odds)).cast("int")
            unknown_prob = 1 / (1 + exp(slope * _log_sum_exp(log_odds) + intercept))
            conditional_prob = exp(array_max(log_odds) - _log_sum_exp(log_odds))
            return struct(
                element_at(lit(list(self.templates)), best_position).alias("family"),
                ((1 - unknown_prob) * conditional_prob).alias("probability"),
                unknown_prob.alias(UNKNOWN),
            )

        return let(self.log_odds(words), predict_family)

    def similarity(self, words: Column, family: Column) -> Column:
        """Return the highest bigram overlap ratio between the words and a family's templates."""
        templates = transform_values(
            _typed_literal(self.templates, "map<string, array<string>>"),
            lambda name, texts: when(
                name == family, transform(texts, _template_bigrams)
            ),
        )

        def max_overlap(bigrams: Column) -> Column:
            size = greatest(F.size(bigrams), lit(_MIN_FRAGMENT_BIGRAMS))
            overlaps = transform(
                templates[family],
                lambda template: try_divide(
                    F.size(array_intersect(bigrams, template)),
                    least(F.size(template), size),
                ),
            )
            return coalesce(array_max(overlaps), lit(0.0))

        return let(let(_replace_synonyms(words), _bigrams), max_overlap)


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_unknown_paragraphs: int = 2_000,
    paragraph_break: str = LINE_BREAK,
    penalty: float = 0.0001,
) -> LicenceModel:
    """Fit a classifier on ``templates``, with a bounded sample of corpus paragraphs as negatives.

    Paragraphs that share an informative bigram with a template may be notices, so they are excluded
    from the *unknown* class. With an empty corpus, that class uses only the built-in hard negatives.
    """
    template_df = _build_template_df(
        docs.sparkSession, [HARD_NEGATIVES, *templates.values()]
    )
    ngrams = template_df.filter("label > 0").select(explode(_ngrams("words"))).collect()
    vocabulary = sorted(
        {ngram for (ngram,) in ngrams if {*ngram.split()} - {*STOP_WORDS}}
    )
    background_df = _sample_background_paragraphs(
        docs, vocabulary, max_unknown_paragraphs, paragraph_break
    )
    vocab_ngrams = array_intersect(
        _ngrams("words"), _typed_literal(vocabulary, "array<string>")
    )
    examples = sorted(
        _build_training_examples(template_df, background_df)
        .select("number", "label", vocab_ngrams)
        .collect()
    )

    labels = np.array([label for _, label, _ in examples])
    features = np.zeros((len(examples), len(vocabulary)), bool)
    for row, (_, _, example_ngrams) in zip(features, examples):
        row[[bisect_left(vocabulary, ngram) for ngram in example_ngrams]] = True
    is_train = np.arange(len(examples)) % _CALIBRATION_INTERVAL > 0
    intercepts, weights = fit_logistic(
        features[is_train], labels[is_train], penalty, penalty, 800
    )
    margins = np.logaddexp.reduce(
        features[~is_train] @ weights + intercepts, axis=1, keepdims=True
    )
    offset, slope = fit_logistic(
        margins, np.sign(labels[~is_train]), lasso=0, ridge=1e-3
    )
    return LicenceModel(
        dict(templates),
        intercepts.tolist(),
        {ngram: row.tolist() for ngram, row in zip(vocabulary, weights) if row.any()},
        (slope.item(), offset.item()),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.6,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Return each row's ``doc_id``, confirmed ``licences`` in sorted order, and all ``findings``.

    A finding is a ``paragraph`` (zero-based index) that is more likely a notice than *unknown*. It
    includes the ``family``, its ``probability``, the ``unknown`` probability, the ``similarity`` to
    the family's templates, and a ``confirmed`` flag for reaching ``min_similarity``. Ties between
    families go to the one listed first. Null and empty texts have no findings. For hard-wrapped
    text, pass a pattern that matches a blank line as ``paragraph_break``.
    """

    def classify(words: Column, paragraph_idx: Column) -> Column:
        def build_finding(prediction: Column) -> Column:
            finding = let(
                model.similarity(words, prediction["family"]),
                lambda similarity: struct(
                    paragraph_idx.alias("paragraph"),
                    *(
                        prediction[field].alias(field)
                        for field in ("family", "probability", UNKNOWN)
                    ),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )
            return when(prediction[UNKNOWN] < 0.5, finding)

        return when(model.has_evidence(words), let(model.verdict(words), build_finding))

    findings = transform(
        split(text_or_empty(), paragraph_break),
        lambda paragraph, i: let(
            _tokenize(paragraph), lambda words: classify(words, i)
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    return docs.select("doc_id", array_compact(findings).alias("findings")).select(
        "doc_id", sort_array(array_distinct(confirmed)).alias("licences"), "findings"
    )


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _tokenize(text: Column) -> Column:
    return find_matches(lower(text), r"[\p{L}\p{N}]+")


def _replace_synonyms(words: Column | str) -> Column:
    synonyms = _typed_literal(SYNONYMS, "map<string, string>")
    return transform(words, lambda word: coalesce(try_element_at(synonyms, word), word))


def _bigrams(words: Column) -> Column:
    positions = indices(F.size(words) - 1)
    pairs = transform(positions, lambda i: concat_ws(" ", words[i], words[i + 1]))
    return array_distinct(pairs)


def _template_bigrams(text: Column) -> Column:
    return let(_replace_synonyms(_tokenize(text)), _bigrams)


def _ngrams(words: Column | str) -> Column:
    return let(
        _replace_synonyms(words), lambda tokens: array_union(tokens, _bigrams(tokens))
    )


def _log_sum_exp(logits: Column) -> Column:
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit))
    )


def _build_template_df(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    classes = _typed_literal(texts_by_class, "array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(classes).alias("label", "texts"))
        .select("label", explode("texts").alias("text"))
        .select("label", _tokenize(col("text")).alias("words"))
    )


def _sample_background_paragraphs(
    docs: DataFrame,
    vocabulary: Sequence[str],
    max_paragraphs: int,
    paragraph_break: str,
) -> DataFrame:
    """Sample non-notice paragraphs, returning their ``words`` and a zero-based ``number``."""
    paragraph = explode(split(text_or_empty(), paragraph_break))
    paragraphs = docs.select("doc_id", paragraph.alias("text"))
    sort_keys = [xxhash64("doc_id", "text"), col("text")]
    vocab_bigrams = [ngram for ngram in vocabulary if " " in ngram]
    return (
        paragraphs.orderBy(*sort_keys)
        .limit(max_paragraphs)
        .withColumn("words", _tokenize(col("text")))
        .filter(
            ~arrays_overlap(
                _ngrams("words"), _typed_literal(vocab_bigrams, "array<string>")
            )
        )
        .select("words", (global_row_number(*sort_keys) - 1).alias("number"))
    )


def _build_training_examples(
    template_df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Union background paragraphs with templates augmented by word dropout and leading context."""
    background_df = cut_lineage(background_df)
    seed = xxhash64("words", "copy")
    noisy_words = F.filter(
        "words", lambda _, i: pmod(xxhash64(seed, i), lit(100)) >= _WORD_DROPOUT_PERCENT
    )
    # About half of the join keys match no paragraph, so those copies get no context.
    context_key = pmod(seed, lit(2 * background_df.count() + 1))
    context_df = background_df.select(
        col("number").alias("context"), col("words").alias("around")
    )
    return (
        template_df.withColumn("copy", explode(indices(lit(_COPIES_PER_TEMPLATE))))
        .select(
            "label",
            seed.alias("number"),
            noisy_words.alias("words"),
            context_key.alias("context"),
        )
        .join(broadcast(context_df), "context", "left")
        .withColumn("words", concat(coalesce("around", array()), "words"))
        .select("label", "number", "words")
        .unionByName(background_df.withColumn("label", lit(0)))
    )
