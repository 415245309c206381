"""A URL filter that generalizes a few rules to all URLs, using only DataFrame functions.

One character-level Markov model is trained on the URLs that the rules allow, and another on those they block.
Witten-Bell smoothing makes the models variable-order: a long context is weighted by how often it was observed.
A URL's score is its mean log-likelihood ratio per character, which Platt scaling on held-out URLs converts to a
probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.llm.frames import filter_most_frequent, unpack_row, pack_row
from wattweave.operators.joins import join_lookup
from wattweave.sources.scratch import stage

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
# Prior probability of a character, used as the base case for smoothing.
_UNIFORM_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_BROADCAST_GRAMS = 100_000
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A fitted model. `contexts` is a materialized table of next-character counts per context of up to `order` characters."""

    contexts: DataFrame
    order: int
    slope: float
    intercept: float

    def block_probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(score * self.slope + self.intercept)))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule`, `verdict`, `score` and `block_probability`.

    The longest rule matching a `url` takes precedence; ties go to the longer host, then to a block rule. An
    unmatched URL is blocked if its probability exceeds `threshold`. If no URL matches any rule, that probability
    is 0.5. A null URL is treated as empty, and a URL without `://` has an empty host and path. Every row gets a
    verdict, and URLs are deduplicated for training. Empty input gives an empty result.
    """
    with_rules = _with_matching_rule(
        pages.select(pack_row(), F.coalesce("url", F.lit("")).alias("url")), rules
    )
    urls = stage(
        with_rules.select("url", F.col("rule.verdict").alias("verdict")).distinct(),
        "urls",
    )
    model = fit_url_model(urls.filter("verdict IS NOT NULL"), order)
    scored = join_lookup(
        with_rules.withColumn("key", _url_key()),
        _scores(urls, model.contexts, order),
        ["key"],
    )
    probability = model.block_probability(F.col("score"))
    return unpack_row(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
        ),
        score=F.col("score"),
        block_probability=probability,
    )


def fit_url_model(labelled: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on distinct `url` and `verdict` rows, using 80% for n-gram counts and 20% for calibration."""
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    contexts = stage(_count_contexts(labelled.filter(~is_holdout), order), "contexts")
    scores = _scores(labelled.filter(is_holdout), contexts, order, "verdict")
    # Safe to collect: scores are means of log count ratios, so there are at most a few thousand bins of width 0.01.
    histogram = (
        scores.groupBy(F.round("score", 2), F.col("verdict") == BLOCK).count().collect()
    )
    return UrlModel(contexts, order, *fit_platt_scaling(sorted(map(tuple, histogram))))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add `score` and `block_probability` for each `url`, including unseen ones. A null URL is treated as empty."""
    packed = pages.select(pack_row(), F.coalesce("url", F.lit("")).alias("url"))
    scores = _scores(packed.select("url").distinct(), model.contexts, model.order)
    scored = join_lookup(packed.withColumn("key", _url_key()), scores, ["key"])
    return unpack_row(
        scored,
        score=F.col("score"),
        block_probability=model.block_probability(F.col("score")),
    )


def fit_platt_scaling(
    histogram: Sequence[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit a logistic curve to (score, label, count) bins by Newton's method and return its slope and intercept.

    Platt's smoothed targets keep both finite when the classes are separable or only one class is present.
    """
    totals = {
        label: sum(n for _, bin_label, n in histogram if bin_label == label)
        for label in (False, True)
    }
    targets = {
        True: (totals[True] + 1) / (totals[True] + 2),
        False: 1 / (totals[False] + 2),
    }
    slope = intercept = 0.0
    for _ in range(_NEWTON_STEPS):
        fitted = [
            (x, (1 + math.tanh((slope * x + intercept) / 2)) / 2, targets[label], n)
            for x, label, n in histogram
        ]
        g0, g1 = (
            sum(n * (p - target) * x**k for x, p, target, n in fitted) for k in range(2)
        )
        h0, h1, h2 = (
            sum(n * p * (1 - p) * x**k for x, p, _, n in fitted) + 1e-3 * (k != 1)
            for k in range(3)
        )
        slope -= (h0 * g1 - h1 * g0) / (h0 * h2 - h1**2)
        intercept -= (h2 * g0 - h1 * g1) / (h0 * h2 - h1**2)
    return slope, intercept


def _url_key() -> Column:
    """Hash the URL to a fixed-size key, avoiding the quadratic cost of repeating it on every per-character row."""
    return F.unhex(F.sha2("url", 224))


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    df = df.withColumns(
        {"host": F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )
    by_precedence = sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        reverse=True,
    )
    match_exprs = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in by_precedence
    )
    return df.withColumn(
        "rule",
        F.coalesce(
            *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
        ),
    )


def _explode_ngrams(order: int) -> Column:
    """Emit one n-gram per URL character and for the end marker, each including the `order` preceding characters."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Emit one row per `gram` and `depth` from 0 to `order`, with the `context` of that length and the `next` character."""
    depths = ngrams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    context = F.substring("gram", order + 1 - F.col("depth"), F.col("depth"))
    return depths.withColumns(
        {"context": context, "next": F.substring("gram", order + 1, 1)}
    )


def _count_contexts(labelled: DataFrame, order: int) -> DataFrame:
    """Count total and distinct next characters per context and verdict. The alphabet size bounds the `followers` map."""
    ngrams = labelled.select(_explode_ngrams(order).alias("gram"), "verdict")
    ngram_counts = ngrams.groupBy("gram").agg(
        *(F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS)
    )
    counts = (
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "next")
        .agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    return counts.groupBy("context").agg(
        F.map_from_entries(F.collect_list(F.struct("next", F.struct(*VERDICTS)))).alias(
            "followers"
        ),
        *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
        *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
    )


def _with_log_likelihood_ratios(
    ngrams: DataFrame, contexts: DataFrame, order: int
) -> DataFrame:
    """Add `ratio` to distinct n-grams: the block-to-allow log-likelihood ratio of the last character."""
    levels = join_lookup(_explode_contexts(ngrams, order), contexts, ["context"])
    level_stats = F.struct(
        "depth",
        F.try_element_at("followers", "next").alias("seen"),
        *contexts.columns[2:],
    )

    def smoothed_probability(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            count = F.coalesce(stats.seen[verdict], F.lit(0))
            total = stats[f"{verdict}_total"]
            n_distinct = stats[f"{verdict}_kinds"]
            return F.coalesce(
                F.try_divide(count + n_distinct * backoff_prob, total + n_distinct),
                backoff_prob,
            )

        return F.aggregate("levels", F.lit(_UNIFORM_PROBABILITY), interpolate)

    grouped = levels.groupBy(*ngrams.columns).agg(
        F.sort_array(F.collect_list(level_stats)).alias("levels")
    )
    return grouped.select(
        *ngrams.columns,
        F.log(smoothed_probability(BLOCK) / smoothed_probability(ALLOW)).alias("ratio"),
    )


def _scores(
    urls: DataFrame, contexts: DataFrame, order: int, *passthrough_cols: str
) -> DataFrame:
    """Compute the `key` and `score` of distinct URLs.

    A bounded number of the most frequent n-grams is broadcast, so those shared by nearly all URLs are aggregated
    map-side. Only the remaining n-grams go through a shuffle join, and none of them is a hot key.
    """
    ngrams = urls.withColumn("key", _url_key()).select(
        "key", *passthrough_cols, _explode_ngrams(order).alias("gram")
    )
    ratios = stage(
        _with_log_likelihood_ratios(ngrams.groupBy("gram").count(), contexts, order),
        "ratios",
    )
    frequent = filter_most_frequent(ratios, "count", _BROADCAST_GRAMS).drop("count")
    broadcast_joined = ngrams.join(F.broadcast(frequent), "gram", "left")
    shuffle_joined = (
        broadcast_joined.filter("ratio IS NULL")
        .drop("ratio")
        .join(ratios.drop("count"), "gram")
    )
    with_ratios = broadcast_joined.filter("ratio IS NOT NULL").unionByName(
        shuffle_joined
    )
    return with_ratios.groupBy("key", *passthrough_cols).agg(
        F.round(F.avg("ratio"), 9).alias("score")
    )
