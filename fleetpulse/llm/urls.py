"""URL filtering using explicit rules, with character-level language models as a fallback.

One variable-order Markov model is trained on allowed URLs and another on blocked URLs, using
Witten-Bell smoothing (1991). The training data consists of pages that match a rule and any labelled
examples. A URL's score is its per-character log-likelihood ratio under the two models. The models
classify unseen hosts, so entire hosts are held out to calibrate the score into a probability.

The models are count tables over all pages. They are joined rather than collected, so they can
scale with the corpus. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import get_last_per_key
from fleetpulse.llm.corpus import null_to_empty, workspace
from fleetpulse.sources.scratch import Scratch, materialize
from fleetpulse.sources.tables import single_row_df

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Maximum context length in characters, and the minimum count for a context to be used.
MAX_CONTEXT = 5
MIN_CONTEXT_COUNT = 2

# Hosts are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5

_UNSEEN_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4
_BEFORE, _AFTER = "\x02", "\x03"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `classify_urls` from a small list of (verdict, host, path) tuples."""
    structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed = structs.cast("array<struct<verdict:string, host:string, path:string>>")
    return single_row_df(spark).select(F.inline(typed))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_threshold: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each row.

    `rules` has `verdict`, `host` and `path`. A rule matches its host and all subdomains by path
    prefix. The longest rule takes precedence, then the longer host, then `block`. Rules with a null
    field or an unknown verdict are ignored. If no rule matches, the model probability is used.

    `examples` has `url` and `verdict`, e.g. from a moderation log. Examples train the models but
    never override a verdict. Those with a null URL or an unknown verdict are ignored.

    A null URL, or one without `://`, has an empty host and path. Unless the training data contains
    both verdicts, the probability is null and unmatched pages are allowed. Duplicate rows get the
    same result, other columns are ignored, and empty input returns no rows. Each URL is exploded
    into one narrow row per character, however long it is.
    """
    parsed = pages.select("page_id", *_parse_url_columns())
    with workspace(pages.sparkSession) as scratch:
        pages_with_rules = scratch.store(
            join_lookup(parsed, _match_rules(parsed, rules), ["host", "path"], "left")
        )
        urls = pages_with_rules.select("host", "path", "shape", "verdict")
        if examples is not None:
            valid_examples = examples.filter(
                F.col("url").isNotNull() & F.col("verdict").isin(*VERDICTS)
            )
            urls = urls.unionByName(
                valid_examples.select(*_parse_url_columns(), "verdict")
            )
        shapes = scratch.store(_count_url_shapes(urls))
        scored = scratch.store(
            shapes.join(_compute_shape_log_ratios(shapes, scratch), "key")
        )
        probabilities = scored.select(
            "shape", _fit_calibration(scored).alias("block_probability")
        )
        model_verdict = F.when(
            F.col("block_probability") > block_threshold, BLOCK
        ).otherwise(ALLOW)
        verdict = F.coalesce("verdict", model_verdict).alias("verdict")
        classified = join_lookup(pages_with_rules, probabilities, ["shape"])
        return materialize(
            classified.select(
                "page_id", "host", "path", "rule", verdict, "block_probability"
            )
        )


def _parse_url_columns() -> list[Column]:
    """Parse `url` into `host`, `path` and `shape`, the normalised URL used as model input."""
    url = null_to_empty("url")
    return [
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        # Map all digits to 0 so that serial numbers do not make the counts sparse.
        F.translate(_ascii_lower(url), "123456789", "000000000").alias("shape"),
    ]


def _match_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each matching host and path."""
    normalized_rules = rules.select("verdict", _ascii_lower("host"), "path").toDF(
        "verdict", "domain", "prefix"
    )
    valid_rules = normalized_rules.filter(F.col("verdict").isin(*VERDICTS)).dropna()
    max_labels = valid_rules.agg(F.max(_count_host_labels("domain"))).scalar()
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.coalesce(max_labels, F.lit(1)))
    )
    domains = parsed.select(
        "host", "path", F.explode(depths).alias("depth")
    ).withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
    matches = (
        domains.join(valid_rules, "domain")
        .filter(F.startswith("path", "prefix"))
        .withColumn("rule", F.concat("domain", "prefix"))
    )
    precedence = [F.length("rule"), "depth", "verdict"]
    return get_last_per_key(matches, ["host", "path"], precedence).select(
        "host", "path", "rule", "verdict"
    )


def _count_url_shapes(urls: DataFrame) -> DataFrame:
    """Count training and held-out URLs by verdict for each shape, and add a compact join `key`."""
    held_out = F.pmod(F.xxhash64("host"), F.lit(CALIBRATION_FOLDS)) == 0
    counts = [
        F.count_if(in_split & (F.col("verdict") == verdict)).alias(name)
        for verdict in VERDICTS
        for name, in_split in ((verdict, ~held_out), (f"{verdict}_held_out", held_out))
    ]
    return urls.groupBy("shape").agg(*counts).withColumn("key", F.unhex(F.md5("shape")))


def _compute_shape_log_ratios(shapes: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the mean of log P(char | block) - log P(char | allow) for each `key`."""
    padded = F.concat(F.lit(_BEFORE * MAX_CONTEXT), "shape", F.lit(_AFTER))
    ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{MAX_CONTEXT + 1}}}))."), 1
    )
    exploded = shapes.withColumn("gram", F.explode(ngrams)).drop("shape")
    totals = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    ratios = scratch.store(
        _compute_ngram_log_ratios(
            scratch.store(exploded.groupBy("gram").agg(*totals)), scratch
        )
    )
    scored = join_lookup(exploded.select("key", "gram"), ratios, ["gram"])
    return scored.groupBy("key").agg(F.avg("log_ratio").alias("log_ratio"))


def _compute_ngram_log_ratios(ngram_counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of each n-gram's last character."""
    orders = ngram_counts.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(MAX_CONTEXT)))
    )
    context = F.right(F.left("gram", F.lit(MAX_CONTEXT)), "order")
    transitions = orders.withColumns(
        {"context": context, "next": F.right("gram", F.lit(1))}
    )
    counts = scratch.store(
        transitions.groupBy("context", "next").agg(
            *[F.sum(name).alias(name) for name in VERDICTS]
        )
    )
    context_stats = counts.groupBy("context").agg(
        *[F.sum(name).alias(f"{name}_total") for name in VERDICTS],
        *[F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in VERDICTS],
    )
    transition_stats = join_lookup(counts, context_stats, ["context"])
    joined = join_lookup(
        transitions.drop(*VERDICTS), transition_stats, ["context", "next"]
    )
    stats_by_order = F.sort_array(
        F.collect_list(F.struct("order", *transition_stats.columns[2:]))
    )
    ratio = _interpolate_probability(F.col("ladder"), BLOCK) / _interpolate_probability(
        F.col("ladder"), ALLOW
    )
    ngram_stats = joined.groupBy("gram").agg(stats_by_order.alias("ladder"))
    return ngram_stats.select("gram", F.log(ratio).alias("log_ratio"))


def _interpolate_probability(stats_by_order: Column, verdict: str) -> Column:
    """Apply Witten-Bell interpolation: more distinct successors give the lower order more weight."""

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        total = stats[f"{verdict}_total"]
        n_distinct = stats[f"{verdict}_kinds"]
        interpolated = (stats[verdict] + n_distinct * lower_order_prob) / (
            total + n_distinct
        )
        return F.when(total >= MIN_CONTEXT_COUNT, interpolated).otherwise(
            lower_order_prob
        )

    return F.aggregate(stats_by_order, F.lit(_UNSEEN_PROBABILITY), interpolate)


def _fit_calibration(scored: DataFrame) -> Column:
    """Calibrate `log_ratio` to a block probability, assuming Gaussian classes with equal priors.

    The means and variance are estimated from held-out URLs. If these are missing a verdict or
    separate the classes no better than chance, the raw ratio is used as the log-odds.
    """
    ratio = F.col("log_ratio")
    class_stats = []
    for verdict in VERDICTS:
        weight = F.col(f"{verdict}_held_out")
        mean, mean_square = (
            F.try_divide(F.sum(weight * ratio**power), F.sum(weight))
            for power in (1, 2)
        )
        trained = F.bool_or(F.col(verdict) > 0).alias("trained")
        class_stats.append(
            F.struct(
                trained, mean.alias("mean"), (mean_square - mean**2).alias("variance")
            )
        )
    allowed, blocked = scored.agg(*class_stats).first()
    if not (allowed.trained and blocked.trained):
        return F.lit(None).cast("double")
    if None not in (allowed.mean, blocked.mean) and blocked.mean > allowed.mean:
        variance = max((allowed.variance + blocked.variance) / 2, _MIN_VARIANCE)
        midpoint = (allowed.mean + blocked.mean) / 2
        ratio = (ratio - midpoint) * (blocked.mean - allowed.mean) / variance
    return 1 / (1 + F.exp(-ratio))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _count_host_labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))
