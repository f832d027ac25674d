"""Quality rules: two fixed base rules, then outlier filtering within each language and source.

Fixed thresholds on symbols or word length do not generalize across languages. Instead, each
document's statistics are compared with its group's using a robust multivariate distance (see
`outliers`). Texts are scanned once and never shuffled, and only built-in expressions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.evaluation import evaluate_once, bind_once
from fleetpulse.llm.corpus import WORD_PATTERN, null_to_empty, words, workspace
from fleetpulse.llm.outliers import chi_squared_quantile, with_robust_distance
from fleetpulse.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"

# Fraction of documents that would be kept if their statistics were normally distributed.
COVERAGE = 0.9999

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


class _Statistic(NamedTuple):
    """A transformed rate, its sampling variance, and a fallback scale for groups with zero spread."""

    value: Column
    noise: Column
    zero_spread: float


def evaluate_quality(
    documents: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    coverage: float = COVERAGE,
) -> DataFrame:
    """Return `doc_id`, the `BASE_STATISTICS`, `base_failed`, `kept` and `distance` for each row.

    A document fails the base rules if it has fewer than `MIN_WORDS` words (including null or empty
    text) or over `MAX_REPEAT_PERCENT` of its words are in repeated n-grams. The remaining documents
    are used to fit their group's estimate, and are kept unless their squared Mahalanobis `distance`
    exceeds the `coverage` quantile. Small groups are shrunk toward their language's estimate, and
    that toward the global one, so a table's only document is compared with itself. Duplicate rows
    get the same result, other columns are ignored and empty input gives empty output. A very long
    text costs one sort of its n-grams.
    """
    stats_df = compute_text_statistics(documents, groups)
    is_too_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    features, noise_variances, fallback_scales = zip(*_transformed_statistics())
    threshold = chi_squared_quantile(coverage, len(features))
    with workspace(documents.sparkSession) as scratch:
        flagged_df = scratch.store(
            stats_df.withColumn("base_failed", is_too_short | is_repetitive)
        )
        features_df = flagged_df.withColumn(
            "vector", F.when(~F.col("base_failed"), F.array(*features))
        )
        scored_df = with_robust_distance(
            features_df,
            _group_names(groups),
            len(features),
            scratch,
            fallback_scales,
            noise_variances,
        )
        is_kept = ~F.col("base_failed") & (F.col("distance") <= threshold)
        return materialize(
            scored_df.select(
                "doc_id",
                *BASE_STATISTICS,
                "base_failed",
                is_kept.alias("kept"),
                "distance",
            )
        )


def compute_text_statistics(
    documents: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `groups` (as `group_0` and so on) and full-text counts for each row.

    `word_chars` counts code points in words, `n_capitals` uppercase letters and `n_symbols` matches
    of `SYMBOLS`. `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts words in n-grams that occur more than once in the text.
    """
    key_cols = ["doc_id", *_group_names(groups)]
    texts_df = documents.select("doc_id", *groups, null_to_empty("text")).toDF(
        *key_cols, "text"
    )
    tokenized_df = texts_df.withColumn(
        "words", evaluate_once(words("text"))
    ).withColumn(
        "lines",
        evaluate_once(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        ),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(
            _sorted_windows(F.col("words")), _count_words_in_repeats
        ),
    }
    return tokenized_df.select(
        *key_cols,
        *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
    )


def _transformed_statistics() -> list[_Statistic]:
    """Return the length-normalized, unstandardized rates used for outlier detection.

    Square root and log transforms make the skewed distributions approximately normal. Sampling
    variance follows a Poisson model, so short texts may deviate more than long ones. The two
    repetition ratios are not transformed: most prose has no repetition, and a square root would make
    one duplicate line in three nearly as extreme as a page of them. In a group without repetition,
    repeating just over half of the lines or two fifths of the words is enough to reject a text. In
    other groups the cutoff depends on the group's spread.
    """

    def rate(numerator: str | float, denominator: str) -> Column:
        return F.try_divide(
            numerator if isinstance(numerator, str) else F.lit(numerator), denominator
        )

    return [
        _Statistic(F.log(rate("word_chars", "n_words")), rate(1.0, "word_chars"), 0.1),
        _Statistic(
            F.sqrt(rate("n_capitals", "word_chars")), rate(0.25, "word_chars"), 0.08
        ),
        _Statistic(F.sqrt(rate("n_symbols", "n_words")), rate(0.25, "n_words"), 0.06),
        _Statistic(rate("n_dup_lines", "n_lines"), F.lit(0.0), 0.1),
        _Statistic(rate("n_repeat_words", "n_words"), F.lit(0.0), 0.08),
    ]


def _sorted_windows(tokens: Column) -> Column:
    def build_window(word: Column, start: Column) -> Column:
        next_words = [tokens[start + offset] for offset in range(1, REPEAT_WINDOW)]
        return F.struct(
            F.concat_ws(" ", word, *next_words).alias("words"), start.alias("start")
        )

    n_windows = F.greatest(F.size(tokens) - REPEAT_WINDOW + 1, F.lit(0))
    return F.sort_array(F.transform(F.slice(tokens, 1, n_windows), build_window))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    starts = F.filter(windows, is_repeated)["start"]
    word_positions = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _group_names(groups: Sequence[str]) -> list[str]:
    return [f"group_{index}" for index in range(len(groups))]
