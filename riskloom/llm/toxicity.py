"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all pairs of their
distinct words. It is approximated with the Nystroem method, using toxic words and the most similar
clean words as landmarks. The decision function then reduces to a sum of per-word scores, so
inference evaluates the kernel once per distinct word. A document is scored by its most toxic
sentence, unless pooling weights for toxic mass and density were fitted on labelled documents.

Texts are first normalised to lowercase letters, and spaced-out letters are joined, so ``i.d.i.o.t``
and ``i d i o t`` both become ``idiot``. The kernel itself handles inserted letters.
"""

import math
import random
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    lower,
    regexp_replace,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.llm.documents import (
    get_consistent_labels,
    sample_labelled_documents,
    text_or_empty,
)
from riskloom.llm.expressions import WORD_PATTERN, find_matches
from riskloom.llm.logistic import fit_logistic
from riskloom.llm.string_kernel import LandmarkKernel
from riskloom.llm.words import Batches, TokenizedTexts, map_chunks, apply_text_udf
from riskloom.operators.joins import prepare_skew_join
from riskloom.sources.scratch import cut_lineage

# (pattern, replacement) pairs, applied in order to lowercased text.
_NORMALISATION_RULES = (
    (r"[.!?]\s", "\n"),
    (r"[^a-z\s\p{L}]+", ""),
    (r" (?<=(?<!\S)\S )(?=\S(?!\S))", ""),
    (r"\S{40}+(?=\S)", "$0 "),
)
_CHAR_NGRAM_LENGTH = 5
# Minimum ratio of an n-gram's relative frequency in toxic texts to that in clean texts.
_MIN_LIFT = 10
_OBFUSCATION_INTERVAL = 4
_MAX_CACHED_WORDS = 500_000
# Input features of the document-level logistic model.
_DOCUMENT_FEATURES = (
    "least(worst_margin, 2D)",
    "log1p(toxic_mass)",
    "log1p(100 * toxic_density)",
)
_SENTENCE_STATISTICS_SCHEMA = (
    "worst_margin double, n_sentences long, n_toxic_sentences long, "
    "toxic_mass double, toxic_density double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the sentence-level SVM and the document-level pooling model.

    A sentence's margin is ``bias`` plus the weighted sum of its kernel values with the landmarks.
    A document's log-odds are ``intercept`` plus its maximum margin, toxic mass and toxic density
    features, weighted by ``pooling``. By default, margins of -1 and 1 score 0.02 and 0.98.
    """

    landmarks: Sequence[str]
    weights: np.ndarray
    bias: float
    pooling: Sequence[float] = (4.0, 0.0, 0.0)
    intercept: float = 0.0


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents_per_class: int = 1_500,
) -> ToxicityModel:
    """Fit a model on up to ``max_documents_per_class`` labelled documents from each class.

    All sentences in clean documents are negative examples. Most sentences in toxic documents are
    also clean, so only those containing a toxic word are used as positives and the rest are
    dropped. Pooling weights are then fitted by logistic regression on the documents, with the
    intercept corrected for class sampling rates. Null labels and ids with conflicting labels are
    ignored.
    """
    sample = cut_lineage(
        sample_labelled_documents(
            docs, labels, label_col, max_documents_per_class, per_class=True
        )
        .select("label", normalise_sentences(F.col("text")).alias("text"))
        .distinct()
    )
    sentences = sample.select(
        "label", explode(find_matches(F.col("text"), r"\S[^\n]*")).alias("text")
    )
    toxic_df = _filter_containing_words(
        sentences.filter("label = 1"), _find_toxic_words(sample)
    )
    model = fit_on_sentences(sentences.filter("label = 0").unionByName(toxic_df))
    if not model.weights.any():
        return model
    training_data = _compute_sentence_statistics(sample, model).selectExpr(
        "label", *_DOCUMENT_FEATURES
    )
    training_data = np.array(sorted(training_data.collect()))
    intercept, pooling = _fit_pooling(
        training_data[:, 1:], np.int64(training_data[:, 0])
    )
    class_counts = dict(
        get_consistent_labels(labels, label_col).groupBy("label").count().collect()
    )
    n_clean, n_toxic = (
        max(class_counts[label], max_documents_per_class) for label in (0, 1)
    )
    return replace(
        model, pooling=pooling, intercept=intercept + math.log(n_toxic / n_clean)
    )


def fit_on_sentences(
    sentences: DataFrame,
    max_sentences_per_group: int = 3_000,
    landmarks_per_class: int = 192,
    cost: float = 10.0,
) -> ToxicityModel:
    """Fit a model on ``sentences`` with the columns ``text`` and ``label`` (1 for toxic).

    The SVM uses up to ``max_sentences_per_group`` sentences from each of three groups: toxic
    sentences, hard negatives (clean sentences with a word similar to an insult), and other clean
    sentences. Positives are augmented with copies that have a letter inserted into each insult.
    A clean word one letter away from an insult can only be distinguished from such an obfuscation
    if it appears in the clean sentences.

    Sentences are deduplicated, and those with a null label or no words are ignored. If a class is
    missing or no word discriminates between the classes, the model classifies every text as clean.
    """
    normalised_text = F.replace(normalise_sentences(F.col("text")), lit("\n"), lit(" "))
    sentences = cut_lineage(
        sentences.select(
            F.col("label").cast("int").alias("label"), normalised_text.alias("text")
        ).distinct()
    ).filter(F.col("text").rlike(WORD_PATTERN))
    toxic_df = sentences.filter("label = 1")
    clean_df = sentences.filter("label = 0")
    toxic_words = _find_toxic_words(toxic_df.union(clean_df)).sort(
        desc("texts"), desc("evidence"), "word"
    )
    insults = [row["word"] for row in toxic_words.limit(landmarks_per_class).collect()]
    if not insults:
        return ToxicityModel(["-"], np.zeros(1), -1.0)

    kernel = LandmarkKernel(insults)
    similarity = apply_text_udf(
        lambda words: pa.array(kernel.nearest(words.to_pylist())),
        "double",
        F.col("word"),
    )
    hard_negatives = (
        clean_df.select("text", explode(_distinct_words()).alias("word"))
        .groupBy("word")
        .agg(F.min("text").alias("text"))
        .withColumn("likeness", similarity)
        .orderBy(desc("likeness"), "word")
        .limit(max_sentences_per_group)
        .collect()
    )
    positives = _sample_texts(toxic_df, max_sentences_per_group)
    positives += _obfuscate_insults(positives[::_OBFUSCATION_INTERVAL], set(insults))
    negatives = [row["text"] for row in hard_negatives] + _sample_texts(
        clean_df, max_sentences_per_group
    )
    clean_landmarks = [row["word"] for row in hard_negatives[:landmarks_per_class]]
    landmarks = list(dict.fromkeys(insults + clean_landmarks))
    return _fit_svm(positives, sorted(set(negatives)), landmarks, cost)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and sentence statistics for each row.

    The statistics are ``worst_margin``, ``n_sentences``, ``n_toxic_sentences``, ``toxic_mass``
    (roughly the insult count) and ``toxic_density`` (toxic mass per word). Texts without letters,
    including null and empty texts, have no sentences and score 0.
    """
    normalised_df = docs.select(
        "doc_id", normalise_sentences(text_or_empty()).alias("text")
    )
    terms = (
        expr(sql) * weight for sql, weight in zip(_DOCUMENT_FEATURES, model.pooling)
    )
    score = when(F.col("n_sentences") > 0, 1 / (1 + exp(-sum(terms, model.intercept))))
    return _compute_sentence_statistics(normalised_df, model).withColumn(
        "score", score.otherwise(0.0)
    )


def normalise_sentences(text: Column) -> Column:
    """Normalise to lowercase letters, one sentence per line, splitting words over 40 letters."""
    text = lower(text)
    for pattern, replacement in _NORMALISATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _compute_sentence_statistics(
    normalised_df: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Replace the ``text`` column with statistics aggregated from its sentences' SVM margins."""

    def score_chunks(chunks: Batches) -> Batches:
        kernel = LandmarkKernel(model.landmarks)
        score_cache = {}
        for chunk in chunks:
            sentences = _TokenizedSentences(chunk["text"])
            if len(score_cache) > _MAX_CACHED_WORDS:
                score_cache.clear()
            uncached = [
                word for word in sentences.vocabulary if word not in score_cache
            ]
            score_cache.update(
                zip(uncached, kernel.times(uncached, model.weights).tolist())
            )
            word_scores = np.fromiter(map(score_cache.get, sentences.vocabulary), float)
            margins = model.bias + sentences.sums(word_scores)
            max_margins = np.full(len(chunk), -1.0)
            np.maximum.at(max_margins, sentences.owners, margins)
            is_toxic, lengths = margins >= 0, sentences.sums(np.ones_like(word_scores))
            # One insult moves a sentence's margin from -1 (clean) to 1 (toxic), a mass of 1.
            n_sentences, n_toxic, mass, n_words = (
                np.bincount(sentences.owners, weights, len(chunk)).astype(float)
                for weights in (None, is_toxic, is_toxic * (margins + 1) / 2, lengths)
            )
            stats = (
                max_margins,
                np.int64(n_sentences),
                np.int64(n_toxic),
                mass,
                mass / np.maximum(n_words, 1),
            )
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *stats], column_names
            )

    schema = StructType(
        [
            *normalised_df.drop("text").schema,
            *StructType.fromDDL(_SENTENCE_STATISTICS_SCHEMA),
        ]
    )
    column_names = schema.names
    return map_chunks(normalised_df, score_chunks, schema)


class _TokenizedSentences:
    """Distinct words per line for a batch of texts. ``owners`` maps each line to its text index."""

    def __init__(self, texts: pa.Array):
        tokens = TokenizedTexts(texts)
        vocabulary, codes = tokens.encoded()
        self.vocabulary = vocabulary.cast(pa.large_string()).to_pylist()
        is_line_start = np.zeros(len(codes) + 1, bool)
        is_line_start[
            np.searchsorted(tokens.starts, np.flatnonzero(tokens.data == ord("\n")))
        ] = True
        is_line_start[0] = True
        self.owners = tokens.owners()[is_line_start[:-1]]
        pairs = np.sort((np.cumsum(is_line_start[:-1]) - 1) << 32 | codes)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        self._lines = pairs >> 32
        self._codes = pairs & 0xFFFFFFFF

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per vocabulary entry) over the distinct words in each line."""
        return np.bincount(self._lines, values[self._codes], len(self.owners))


def _distinct_words() -> Column:
    return array_distinct(find_matches(F.col("text"), WORD_PATTERN))


def _filter_containing_words(sentences: DataFrame, words: DataFrame) -> DataFrame:
    exploded_df = sentences.withColumn("word", explode(_distinct_words()))
    return exploded_df.join(prepare_skew_join(words), "word", "left_semi").drop("word")


def _sample_texts(sentences: DataFrame, max_rows: int) -> list[str]:
    sample = sentences.orderBy(xxhash64("text"), "text").limit(max_rows)
    return [row["text"] for row in sample.collect()]


def _obfuscate_insults(sentences: list[str], insults: set[str]) -> list[str]:
    rng = random.Random(0)

    def obfuscate(word: str) -> str:
        position = rng.randint(1, len(word))
        letter = rng.choice(string.ascii_lowercase)
        return word[:position] + letter + word[position:] if word in insults else word

    return [" ".join(map(obfuscate, sentence.split())) for sentence in sentences]


def _find_toxic_words(texts: DataFrame) -> DataFrame:
    """Return the words associated with the toxic class in deduplicated, labelled texts.

    Words are scored by character n-grams, so forms of the same stem share counts. An n-gram with
    high lift in toxic texts is selected if it is significant after multiple-testing correction, or
    if it has the highest ``evidence`` (log-likelihood ratio) in at least one toxic text.
    """
    padded_word = concat(lit("^"), F.col("word"), lit("$"))
    starts = sequence(
        lit(1), greatest(length(padded_word) - _CHAR_NGRAM_LENGTH + 1, lit(1))
    )

    def explode_ngrams(df: DataFrame) -> DataFrame:
        ngram = substring(padded_word, "start", _CHAR_NGRAM_LENGTH)
        return df.withColumn("start", explode(starts)).withColumn("fragment", ngram)

    words = texts.withColumn("id", xxhash64("text")).select(
        "label", "id", explode(_distinct_words()).alias("word")
    )
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    by_word = words.selectExpr("word", "label AS toxic", "1 - label AS clean").groupBy(
        "word"
    )
    ngram_counts = cut_lineage(
        explode_ngrams(by_word.agg(*count_aggs)).groupBy("fragment").agg(*count_aggs)
    )
    n_ngrams, total_toxic, total_clean = ngram_counts.agg(
        count("*"), *count_aggs
    ).first()
    if not (total_toxic and total_clean):
        return words.selectExpr("word", "0L AS texts", "0D AS evidence").filter("false")

    def llr_term(observed: Column, class_total: int) -> Column:
        expected = expr("toxic + clean") * (class_total / (total_toxic + total_clean))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    candidates = ngram_counts.filter(
        n_toxic / total_toxic >= _MIN_LIFT * n_clean / total_clean
    ).select(
        "fragment",
        (llr_term(n_toxic, total_toxic) + llr_term(n_clean, total_clean)).alias(
            "evidence"
        ),
    )
    matches = cut_lineage(
        explode_ngrams(words.filter("label = 1")).join(candidates, "fragment")
    )
    best_per_text = matches.groupBy("id").agg(
        F.max(struct("evidence", "fragment")).alias("best")
    )
    is_significant = F.col("evidence") >= math.log(100 * n_ngrams)
    return (
        matches.join(best_per_text, "id")
        .filter(is_significant | (F.col("fragment") == F.col("best.fragment")))
        .groupBy("word")
        .agg(count_distinct("id").alias("texts"), F.max("evidence").alias("evidence"))
    )


def _fit_svm(
    positives: list[str], negatives: list[str], landmarks: list[str], cost: float
) -> ToxicityModel:
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.times(landmarks, np.eye(len(landmarks)))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    texts = positives + negatives
    features = np.ones((len(texts), whitening.shape[1] + 1))
    for start in range(0, len(texts), 500):
        sentences = _TokenizedSentences(pa.array(texts[start : start + 500]))
        word_features = kernel.times(sentences.vocabulary, whitening)
        features[start : start + 500, :-1] = np.column_stack(
            [sentences.sums(col) for col in word_features.T]
        )
    signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    solution = _minimise_squared_hinge(features, signs, cost)
    return ToxicityModel(landmarks, whitening @ solution[:-1], float(solution[-1]))


def _fit_pooling(features: np.ndarray, labels: np.ndarray) -> tuple[float, list[float]]:
    """Fit an intercept and weights, dropping negative-weight features to keep scores monotonic."""
    intercept, weights = fit_logistic(features, labels, lasso=0, ridge=1e-4)
    if (weights < 0).any():
        return _fit_pooling(features * (weights.T > 0), labels)
    return intercept.item(), weights.ravel().tolist()


def _minimise_squared_hinge(
    features: np.ndarray, signs: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM using Newton's method in the primal (Chapelle, 2007)."""

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - signs * (features @ weights), 0)
        return weights @ weights + cost * slack @ slack

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        is_support = signs * (features @ weights) < 1
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = np.linalg.solve(hessian, support_vectors.T @ signs[is_support]) - weights
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(next_weights) >= objective(weights) * (1 - 1e-9):
            break
        weights = next_weights
    return weights
