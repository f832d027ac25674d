"""Formatting, frequency counts and issue clustering for user feedback and crash reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.algorithms.components import find_connected_components
from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import with_rank
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.sources.scratch import Scratch, materialize

FREQUENT_PERCENT = 1

# Text that varies between reports of the same issue: quoted values, and tokens that contain a digit
# or are joined by `_`, `.`, `/` or `@`, such as counts, IDs, form names and addresses.
_QUOTED_PATTERN = r'"[^"\n]*+"' + r"|(?<![\p{L}\p{N}])'[^'\n]*+'"
_VARIABLE_TOKEN_PATTERN = r"\p{N}|[\p{L}\p{M}][_./@]\p{L}"
_JSON_KEY_PATTERN = r'"(\w++)":'
_WORD_PATTERN = r"[\p{L}\p{M}]+"

# Words that do not affect which issue a message describes.
STOP_WORDS = (
    "a",
    "an",
    "are",
    "be",
    "been",
    "had",
    "has",
    "have",
    "is",
    "the",
    "was",
    "were",
)

# Words that always change which issue a message describes.
NEGATIONS = ("never", "no", "not", "without")

# Negation phrases, all of which are normalised to "not".
_NEGATION_PATTERN = (
    r"\b(?:(?:(?:can|could|did|do|does|will|would)\s*+)?not|\p{L}+n['’]t|unable(?:\s++to)?"
    r"|fail(?:ed|s)?\s++to)(?:\s++able\s++to)?\b"
)

# Minimum weighted Jaccard similarity required to link two token sets.
MIN_SHARED_WEIGHT = 0.5

# Prevents floating-point error in summed weights from rejecting a match exactly at the threshold.
_FLOAT_TOLERANCE = 1e-12

# Blocking keys are extended with more tokens until they have at most this many candidates.
_HOT_KEY_THRESHOLD = 8


def feedback_docs(feedback: DataFrame) -> DataFrame:
    """Return all feedback, with the message wrapped in `<pre>` tags for display."""
    detail = F.concat_ws("", F.lit("<pre>"), "message", F.lit("</pre>"))
    return feedback.withColumn("detail", detail).drop("message")


def frequent_feedback_messages(
    feedback: DataFrame, min_percent: float = FREQUENT_PERCENT
) -> DataFrame:
    """Return exact counts of messages making up at least `min_percent` of non-null messages."""
    messages = feedback.select(
        evaluate_once(F.col("message")).alias("message")
    ).dropna()
    counts = messages.groupBy("message").agg(F.count("*").alias("n_reports"))
    counts_with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("n_reports")).scalar()
    )
    return counts_with_total.filter(
        F.col("n_reports") * 100 >= F.col("n_total") * min_percent
    )


def feedback_issue_groups(feedback: DataFrame) -> DataFrame:
    """Cluster messages into issues, ranked by the number of affected users.

    See `with_issue_ids` for the clustering rules. `example` is the issue's most common message.
    """
    with Scratch(feedback.sparkSession) as scratch:
        user_messages = feedback.groupBy("message", "partner_name", "username").agg(
            F.count("*").alias("n_reports"),
            F.min("reported").alias("first_seen"),
            F.max("reported").alias("last_seen"),
        )
        issues = materialize(_summarise_issues(with_issue_ids(user_messages, scratch)))
    return with_rank(issues, "n_users", "rank").select("rank", *issues.columns)


def with_issue_ids(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return rows with a non-null `message`, adding `issue_id`. The result is backed by `scratch`.

    Each message is normalised to a lowercase token set without stop words or variable values.
    Negation phrases such as "could not", "couldn't" and "unable to" become a single token.
    Tokens are weighted by rarity, and two token sets can match in either of two ways:

    - Containment: one only adds tokens to the other, such as "again", in any number or position.
    - Overlap: a suffix of one is a prefix of the other, as in "Sorry, sync timed out" and
      "Sync timed out again".

    In both cases, the unshared tokens must weigh no more than the shared ones. Adding a negation
    or replacing a token, such as "open" with "submit", indicates a different issue. Each token set
    links only to its most similar subset, falling back to its most similar lower-weight overlap,
    so it cannot chain two issues together. Each connected component is one issue.
    """
    tokenized = df.withColumn("wording", _tokenize_message(F.col("message")))
    tokenized = tokenized.withColumn("wording_id", _hash_token_set(F.col("wording")))
    tokenized = scratch.store(tokenized).dropna(subset="message")
    token_sets = scratch.store(tokenized.select("wording_id", "wording").distinct())
    weighted_sets = scratch.store(_compute_token_weights(token_sets))
    edges = _build_containment_edges(
        _generate_candidate_pairs(weighted_sets, scratch)
    ).unionByName(_build_overlap_edges(token_sets, weighted_sets))
    best_match = F.max(F.struct("is_original", "similarity", "neighbour"))["neighbour"]
    components = find_connected_components(
        edges.groupBy("node").agg(best_match.alias("neighbour")), [], scratch
    )
    clustered = tokenized.join(components, F.col("wording_id") == F.col("node"), "left")
    return clustered.select(
        *df.columns, F.hex(F.coalesce("root", "wording_id")).alias("issue_id")
    )


def _tokenize_message(message: Column) -> Column:
    """Return distinct normalised tokens in order, or the trimmed message if no tokens remain."""
    normalised = F.regexp_replace(F.lower(message), _JSON_KEY_PATTERN, " $1 ")
    raw_tokens = F.split(F.regexp_replace(normalised, _QUOTED_PATTERN, " "), r"\s+")
    template = F.array_join(
        F.filter(raw_tokens, lambda token: ~token.rlike(_VARIABLE_TOKEN_PATTERN)), " "
    )
    words = F.regexp_extract_all(
        F.regexp_replace(template, _NEGATION_PATTERN, "not"), F.lit(_WORD_PATTERN), 0
    )
    tokens = F.array_except(words, F.lit(list(STOP_WORDS)))
    return F.when(F.array_size(tokens) > 0, tokens).otherwise(F.array(F.trim(message)))


def _hash_token_set(tokens: Column) -> Column:
    """Compute an order-independent hash by XORing the token hashes."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        tokens, zero, lambda acc, token: acc.bitwiseXOR(F.xxhash64(token))
    )


def _compute_token_weights(token_sets: DataFrame) -> DataFrame:
    """Return each token set's `words` (rarest first), their `weights` and the `total` weight.

    Weights use inverse document frequency: 1 for a token in every set, approaching 2 for rare ones.
    """
    tokens = token_sets.select("wording_id", F.explode("wording").alias("word"))
    n_token_sets = token_sets.agg(F.count("*")).scalar()
    doc_frequencies = tokens.groupBy("word").agg(F.count("*").alias("n_uses"))
    scaled_idf = F.log(n_token_sets / F.col("n_uses")) / F.log1p(n_token_sets)
    weighted_tokens = join_lookup(
        tokens, doc_frequencies.withColumn("weight", 1 + scaled_idf), ["word"]
    )
    tokens_by_frequency = F.sort_array(
        F.collect_set(F.struct("n_uses", "word", "weight"))
    )
    ranked = weighted_tokens.groupBy("wording_id").agg(
        tokens_by_frequency.alias("ranked")
    )
    total_weight = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, token: acc + token["weight"]
    )
    columns = {
        "words": F.col("ranked.word"),
        "weights": F.col("ranked.weight"),
        "total": total_weight,
    }
    return ranked.withColumns(columns).drop("ranked")


def _generate_candidate_pairs(weighted_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each token set with its candidate subsets (`neighbour`, `original` and `shared`).

    Subsets are indexed using their rarest token as the blocking key. While a key is hot, the next
    token is appended to it. Each set probes the keys formed from its own tokens and extends only
    the hot ones. This finds every true subset while keeping the candidates per key low.
    """
    initial_columns = {"key": F.lit(0).cast("bigint"), "place": F.lit(-1)}
    probes = weighted_sets.drop("weights").withColumns(initial_columns)
    subsets = probes.drop("place").toDF("neighbour", "original", "shared", "key")
    pairs_by_depth = []
    while True:
        depth = len(pairs_by_depth)
        prefix_index = subsets.withColumn(
            "key", F.xxhash64("key", F.get("original", depth))
        )
        expanded_probes = (
            probes.select("*", F.posexplode("words").alias("next", "word"))
            .filter(F.col("next") > F.col("place"))
            .withColumns({"key": F.xxhash64("key", "word"), "place": F.col("next")})
            .drop("next", "word")
        )
        has_more_tokens = F.array_size("original") > depth + 1
        key_counts = (
            prefix_index.filter(has_more_tokens)
            .groupBy(F.col("key").alias("crowded"))
            .count()
        )
        hot_keys = scratch.store(
            key_counts.filter(F.col("count") > _HOT_KEY_THRESHOLD).select("crowded")
        )
        is_hot_key = F.col("key") == F.col("crowded")
        pairs_by_depth.append(
            join_lookup(
                expanded_probes,
                prefix_index.join(hot_keys, is_hot_key & has_more_tokens, "left_anti"),
                ["key"],
            )
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.union, pairs_by_depth)
        subsets = scratch.store(
            prefix_index.join(hot_keys, is_hot_key & has_more_tokens, "left_semi")
        )
        probes = scratch.store(expanded_probes.join(hot_keys, is_hot_key, "left_semi"))


def _build_containment_edges(candidates: DataFrame) -> DataFrame:
    """Build edges from each token set (`node`) to its matching subsets (`neighbour`)."""
    added_tokens = F.array_except("words", "original")
    matches = candidates.filter(
        (F.array_size("original") < F.array_size("words"))
        & (F.col("shared") >= (MIN_SHARED_WEIGHT - _FLOAT_TOLERANCE) * F.col("total"))
        & (
            F.array_size("original") + F.array_size(added_tokens)
            == F.array_size("words")
        )
        & ~F.arrays_overlap(added_tokens, F.lit(list(NEGATIONS)))
    )
    return matches.select(
        F.col("wording_id").alias("node"),
        "neighbour",
        (F.col("shared") / F.col("total")).alias("similarity"),
        F.lit(True).alias("is_original"),
    )


def _build_overlap_edges(token_sets: DataFrame, weighted_sets: DataFrame) -> DataFrame:
    """Build edges between overlapping sets, from higher weight (`node`) to lower (`neighbour`).

    Each n-gram links only the lowest-weight set it starts and the lowest-weight set it ends. Other
    sets differ from these at the same position, as with "open" and "submit". This takes a single
    aggregation over two rows per token, regardless of how many sets share an n-gram.
    """
    token_weights = F.inline(F.arrays_zip("words", "weights")).alias("word", "weight")
    token_positions = token_sets.select(
        "wording_id",
        F.xxhash64("wording").alias("sequence"),
        F.posexplode("wording").alias("place", "word"),
    ).join(
        weighted_sets.select("wording_id", "total", token_weights),
        ["wording_id", "word"],
    )
    ngrams = _extract_prefixes_or_suffixes(token_positions, leading=True).unionByName(
        _extract_prefixes_or_suffixes(token_positions, leading=False)
    )
    weight_and_id = F.struct("total", "wording_id")
    overlaps = ngrams.groupBy("run").agg(
        F.min(F.when(F.col("leading"), weight_and_id)).alias("begun"),
        F.min(F.when(~F.col("leading"), weight_and_id)).alias("ended"),
        F.max("shared").alias("shared"),
    )
    union_weight = F.col("begun.total") + F.col("ended.total") - F.col("shared")
    edges = overlaps.filter(
        F.col("begun.wording_id") != F.col("ended.wording_id")
    ).select(
        F.greatest("begun", "ended")["wording_id"].alias("node"),
        F.least("begun", "ended")["wording_id"].alias("neighbour"),
        (F.col("shared") / union_weight).alias("similarity"),
        F.lit(False).alias("is_original"),
    )
    return edges.filter(F.col("similarity") >= MIN_SHARED_WEIGHT - _FLOAT_TOLERANCE)


def _extract_prefixes_or_suffixes(
    token_positions: DataFrame, leading: bool
) -> DataFrame:
    """Return proper prefixes (if `leading`) or suffixes that retain all of a sequence's negations.

    `shared` is the n-gram's weight. Tokens are distinct, so its bigrams identify it (`run`).
    """
    position_window = Window.partitionBy("sequence").orderBy(
        F.asc("place") if leading else F.desc("place")
    )
    running_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_token = F.lag("word").over(position_window)
    token = F.col("word")
    bigram_hash = (
        F.xxhash64(prev_token, token) if leading else F.xxhash64(token, prev_token)
    )
    n_negations = F.count_if(token.isin(*NEGATIONS))
    has_all_negations = n_negations.over(running_window) == n_negations.over(
        Window.partitionBy("sequence")
    )
    ngrams = token_positions.withColumn(
        "pair", F.when(prev_token.isNotNull(), bigram_hash)
    ).select(
        "wording_id",
        "total",
        F.lit(leading).alias("leading"),
        F.bit_xor("pair").over(running_window).alias("run"),
        F.sum("weight").over(running_window).alias("shared"),
        (F.lead("word").over(position_window).isNotNull() & has_all_negations).alias(
            "fits"
        ),
    )
    meets_min_weight = F.col("shared") >= MIN_SHARED_WEIGHT * F.col("total")
    return (
        ngrams.filter(F.col("fits") & meets_min_weight)
        .dropna(subset="run")
        .drop("fits")
    )


def _summarise_issues(clustered: DataFrame) -> DataFrame:
    message_counts = clustered.groupBy("issue_id", "message").agg(
        F.sum("n_reports").alias("n")
    )
    message_stats = message_counts.groupBy("issue_id").agg(
        F.min_by("message", F.struct(-F.col("n"), "message")).alias("example"),
        F.count("*").alias("n_messages"),
    )
    impact_stats = clustered.groupBy("issue_id").agg(
        F.count_distinct("partner_name", "username").alias("n_users"),
        F.count_distinct("partner_name").alias("n_partners"),
        F.sum("n_reports").alias("n_reports"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return message_stats.join(impact_stats, "issue_id")
