"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules remove texts that are too short or too repetitive. Every other text becomes a
feature vector of transformed statistics, and is rejected if its Mahalanobis distance from a robust
estimate of its peer group's distribution is too large. The estimate tolerates outliers until they
make up half of the group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
)

from tallyhouse.llm.frames import digest, stored, pack_row
from tallyhouse.llm.robust import (
    chi_square_quantile,
    fit_minimum_covariance,
    with_distances,
)
from tallyhouse.llm.text_statistics import COUNT_COLUMNS, with_counts
from tallyhouse.operators.skew import skew_aware_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each feature expression to its minimum scale. Proportions use the arcsine square root
# transform to stabilize their variance. Good texts occasionally contain many digits or repeat a
# line, so those features get a higher minimum.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_upper / word_chars))": 0.06,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}

# Peer groups in fallback order. A document is compared with the first one that has enough members.
_PEER_GROUP_COLUMNS = {
    "source": ("lang", "source"),
    "language": ("lang",),
    "corpus": (),
}


def evaluate_quality(
    documents: DataFrame, false_positive_rate: float = 1e-6, min_peers: int = 50
) -> DataFrame:
    """Return `doc_id`, the text's counts, `base_failed`, `peers`, `distance` and `kept` for each row.

    The distance threshold would reject `false_positive_rate` of normally distributed vectors. A source
    with fewer than `min_peers` distinct vectors in a language falls back to the language, and then
    to the corpus; `peers` names the level used. Vectors are deduplicated before fitting.

    A null or empty text fails the fixed rules, and rows that fail them have no distance. Null is a
    valid language or source, and ids are passed through. Duplicate rows each get the same result,
    and texts are never truncated. Other columns are ignored; empty input gives empty output.
    """
    results = _judged(
        documents, col("doc_id").cast("long"), false_positive_rate, min_peers
    )
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "peers", "distance", "kept"
    )


def drop_low_quality(
    documents: DataFrame, false_positive_rate: float = 1e-6, min_peers: int = 50
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    # A row's result depends only on these columns, so their hash is a safe join key regardless of ids.
    content_hash = digest(to_json(struct(*_quality_input_columns()))).alias("content")
    results = _judged(documents, content_hash, false_positive_rate, min_peers)
    rejected = stored(results.filter("NOT kept").select("content").distinct())
    rows = documents.select(pack_row(documents), content_hash)
    key_counts = results.groupBy("content").count()
    return skew_aware_join(
        rows, rejected, ["content"], "left_anti", counts=key_counts
    ).select("row.*")


def _quality_input_columns() -> list[Column]:
    return [col(name).cast("string").alias(name) for name in ("text", "lang", "source")]


def _judged(
    documents: DataFrame, key_column: Column, false_positive_rate: float, min_peers: int
) -> DataFrame:
    texts = documents.select(key_column, *_quality_input_columns())
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    features = (
        stored(with_counts(texts))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("vector", when(~col("base_failed"), array(*map(expr, FEATURES))))
    )
    points = features.filter("NOT base_failed").select(
        explode(_peer_group_keys()).alias("group"), "vector"
    )
    estimates = fit_minimum_covariance(
        stored(points.distinct()), list(FEATURES.values())
    )
    source_estimates = stored(_select_peer_estimates(features, estimates, min_peers))

    scored = with_distances(
        features.withColumn("group", _peer_group_key("source")),
        source_estimates,
        len(FEATURES),
    )
    within_threshold = col("squared_distance") <= chi_square_quantile(
        1 - false_positive_rate, len(FEATURES)
    )
    return scored.withColumns(
        {
            "distance": sqrt("squared_distance"),
            "kept": ~col("base_failed") & within_threshold,
        }
    )


def _peer_group_key(peers: str) -> Column:
    """Build a null-safe JSON string key for the given peer group level."""
    return to_json(struct(lit(peers).alias("peers"), *_PEER_GROUP_COLUMNS[peers]))


def _peer_group_keys() -> Column:
    return array(*map(_peer_group_key, _PEER_GROUP_COLUMNS))


def _select_peer_estimates(
    features: DataFrame, estimates: DataFrame, min_peers: int
) -> DataFrame:
    """Return the row count and the most specific eligible estimate for each language and source."""
    sources = features.groupBy("lang", "source").agg(count("*").alias("rows"))
    candidates = sources.select(
        "*", posexplode(_peer_group_keys()).alias("level", "group")
    ).join(estimates, "group", "left")
    eligible = candidates.filter(
        (col("members") >= min_peers) | (col("level") == len(_PEER_GROUP_COLUMNS) - 1)
    )
    estimate = struct(
        lit(list(_PEER_GROUP_COLUMNS))[col("level")].alias("peers"),
        "center",
        "precision",
    )
    by_source = eligible.groupBy(
        _peer_group_key("source").alias("group"), col("rows").alias("members")
    )
    return by_source.agg(min_by(estimate, "level").alias("estimate")).select(
        "group", "members", "estimate.*"
    )
