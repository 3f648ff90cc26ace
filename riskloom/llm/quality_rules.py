"""Quality rules with risk-controlled cutoffs (Learn then Test; Angelopoulos et al., 2021).

Each rule rejects a text when a ratio, such as its symbol ratio, exceeds a cutoff.

1. A third of the labelled documents is used to propose the most discriminative cutoff per rule.
2. The proposals define a sequence of nested filters, from one that rejects nothing (level 0) up to
   the proposed cutoffs themselves.
3. The remaining labelled documents are the holdout. For each stratum and level, an exact binomial
   test checks the null hypothesis that the false rejection rate exceeds ``max_false_rejection``.
4. Each stratum uses the strictest level that passes. Levels are tested in a fixed sequence, which
   needs no multiple-testing correction, and ``error_rate`` is split evenly over strata (Bonferroni).

With probability ``1 - error_rate``, in all strata simultaneously, the combined rules reject at most
``max_false_rejection`` of the good documents that pass the fixed base rules. The guarantee does not
cover the base rules, and it assumes that the labelled documents are an independent random sample.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    median,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.sql_text import name
from riskloom.llm.documents import get_consistent_labels, text_or_empty
from riskloom.llm.expressions import WORD_PATTERN, indices, let, find_matches, total
from riskloom.operators.joins import join_group_stats, prepare_skew_join
from riskloom.sources.scratch import cut_lineage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
STRICTNESS_LEVELS = 20

# The (numerator, denominator) SQL expressions for each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "repeated_words": ("n_words - n_distinct_words", "n_words"),
}
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_exclamations": "[!?]",
}
_CUTOFF_STEPS = 200
# Terms more than this many standard deviations from the mean are negligible in double precision.
_TAIL_DEVIATIONS = 40
# Cost of rejecting a good document when proposing a cutoff, relative to a gain of 1 for rejecting a
# bad one. A rule is only proposed if its net gain exceeds this value.
_FALSE_REJECTION_COST = 3


@dataclass(frozen=True)
class QualityRuleResults:
    """Per-document filter results and per-stratum calibration results.

    ``documents`` has one row per input row, with its counts, ``base_failed`` and ``kept``.
    ``strata`` has one row per stratum with good holdout documents: their count (``n_good``), the
    selected ``level``, its false rejections (``n_rejected``), its ``p_value`` and its ``cutoffs``.
    """

    documents: DataFrame
    strata: DataFrame


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the counts used by the rules for each row.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.
    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text,
    including the first occurrence. All counts are 0 for a null or empty text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id",
        *passthrough_cols,
        text_or_empty().alias("text"),
        find_matches(text_or_empty(), WORD_PATTERN).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    count_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        **{
            col_name: regexp_count(text, lit(pattern))
            for col_name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        },
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_distinct_words": size(
            array_distinct(transform(words, lambda w: xxhash64(w)))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    counts = tokenized.withColumns(
        {col_name: expr.cast("long") for col_name, expr in count_exprs.items()}
    )
    return counts.drop("text", "words", "lines")


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> QualityRuleResults:
    """Calibrate cutoffs per stratum using all of ``labels`` (1 for good), and apply them.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    over 30% of its words in repeated windows. Other texts are kept unless a ratio strictly exceeds
    its cutoff. Null is treated as its own stratum. A stratum with too few good holdout documents to
    certify any level uses only the base rules. Null labels and ids with conflicting labels are
    ignored. Duplicate texts count once per stratum and always fall in the same split.
    """
    is_base_failure = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    passthrough_cols = col(name(stratum_col)).alias("stratum"), xxhash64(
        text_or_empty()
    ).alias("text_hash")
    counts = cut_lineage(
        compute_text_counts(docs, *passthrough_cols).withColumn(
            "base_failed", is_base_failure
        )
    )
    labelled = cut_lineage(
        counts.filter(~col("base_failed"))
        .join(prepare_skew_join(get_consistent_labels(labels, label_col)), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    in_proposal_split = pmod("text_hash", lit(3)) == 0
    proposals = _propose_cutoffs(labelled.filter(in_proposal_split))
    holdout = labelled.filter(~in_proposal_split & (col("label") == 1))
    strata = _calibrate_cutoffs(holdout, proposals, max_false_rejection, error_rate)

    level = coalesce("level", lit(0))
    documents = (
        join_group_stats(counts, strata.select("stratum", "level"), ["stratum"])
        .withColumn("kept", ~col("base_failed") & ~_is_rejected(proposals, level))
        .drop("text_hash", "level")
    )
    return QualityRuleResults(documents, strata)


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the exact probability of at most ``successes`` in ``trials``, in O(sqrt(trials)).

    Terms are accumulated one count at a time. ``share`` is the latest term's fraction of the
    probability mass so far, and each count above ``successes`` scales ``tail`` by ``1 - share``.
    """
    mean = trials * rate
    half_width = _TAIL_DEVIATIONS * (sqrt(mean * (1 - rate)) + 1)
    lower = greatest(floor(mean - half_width), lit(0))
    upper = least(ceil(mean + half_width), trials)

    def accumulate_term(acc: Column, count: Column) -> Column:
        growth = acc["share"] * (trials - count) / (count + 1) * (rate / (1 - rate))
        tail = acc["tail"] / when(count >= successes, 1 + growth).otherwise(1.0)
        return struct((growth / (1 + growth)).alias("share"), tail.alias("tail"))

    initial_state = struct(lit(1.0).alias("share"), lit(1.0).alias("tail"))
    return aggregate(sequence(lower, upper), initial_state, accumulate_term)["tail"]


def _count_words_in_repeated_windows(words: Column) -> Column:
    starts = indices(size(words) - (REPEAT_WINDOW - 1))

    def slice_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_windows, i + offset)["words"] for offset in (-1, 1)
            )
            return (window["words"] == prev_words) | (window["words"] == next_words)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts, lambda start, i: get(duplicate_starts, i + 1) - start
        )
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_repeated_words(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda window_hash, start: struct(
                window_hash,
                concat_ws(" ", slice_window(start)).alias("words"),
                start.alias("start"),
            ),
        )
        exact_count = let(
            let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        # Distinct hashes imply distinct windows, so most texts can skip the sort.
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            exact_count
        )

    return let(
        transform(starts, lambda start: xxhash64(slice_window(start))),
        count_repeated_words,
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(f"({numerator}) / greatest({denominator}, 1)")


def _cutoff(proposal: float, level: Column) -> Column:
    """Interpolate geometrically from 1 at level 0, which no ratio exceeds, down to ``proposal``."""
    return F.pow(lit(proposal), level / STRICTNESS_LEVELS)


def _is_rejected(proposals: dict[str, float], level: Column) -> Column:
    violations = (
        _rule_ratio(rule) > _cutoff(proposal, level)
        for rule, proposal in proposals.items()
    )
    return array_contains(array(lit(False), *violations), True)


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return the cutoff with the highest cost-weighted gain per rule, using the median on ties."""
    buckets = create_map(
        *(
            expr
            for rule in RULES
            for expr in (lit(rule), ceil(_rule_ratio(rule) * _CUTOFF_STEPS))
        )
    )
    histogram = (
        labelled.select("label", explode(buckets).alias("rule", "step"))
        .groupBy("rule", "step")
        .agg(
            F.sum(when(col("label") == 1, -_FALSE_REJECTION_COST).otherwise(1)).alias(
                "gain"
            )
        )
    )
    gains = (
        histogram.select("rule", "gain", explode(indices(col("step"))).alias("cutoff"))
        .filter("cutoff > 0")
        .groupBy("rule", "cutoff")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("best", F.max("gain").over(Window.partitionBy("rule")))
    )
    best_by_rule = gains.filter(
        f"gain = best AND gain > {_FALSE_REJECTION_COST}"
    ).groupBy("rule")
    medians = sorted(best_by_rule.agg(median("cutoff")).collect())
    return {rule: step / _CUTOFF_STEPS for rule, step in medians}


def _calibrate_cutoffs(
    holdout: DataFrame,
    proposals: dict[str, float],
    max_false_rejection: float,
    error_rate: float,
) -> DataFrame:
    rejection_counts = (
        count_if(_is_rejected(proposals, lit(level)))
        for level in range(STRICTNESS_LEVELS + 1)
    )
    strata = cut_lineage(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("n_good"), array(*rejection_counts).alias("by_level")
        )
    )
    significance = error_rate / max(strata.count(), 1)
    trials = col("n_good")
    p_values = transform(
        "by_level", lambda n: binomial_cdf(n, trials, max_false_rejection)
    )
    # The p-values are non-decreasing in the level, so the passing levels form a prefix.
    n_passed = size(F.filter("p_values", lambda p_value: p_value <= significance))
    level = col("level")
    cutoffs = (_cutoff(proposal, level) for proposal in proposals.values())
    return (
        strata.withColumn("p_values", p_values)
        .withColumn("level", greatest(n_passed - 1, lit(0)))
        .select(
            "stratum",
            "n_good",
            level,
            col("by_level")[level].alias("n_rejected"),
            col("p_values")[level].alias("p_value"),
            map_from_arrays(lit(list(proposals)), array(*cutoffs))
            .cast("map<string, double>")
            .alias("cutoffs"),
        )
    )
