"""Rule-based URL filtering, falling back to character n-gram language models.

One Markov model is trained on allowed URLs and one on blocked URLs. A URL's score is its
log-likelihood ratio per character, calibrated to a probability on held-out examples. Counting,
smoothing and scoring are implemented as aggregations and joins, so the models are tables that can
scale with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import fingerprint, lookup, stored

VERDICTS = ("allow", "block")
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
START, END = "\x02", "\x03"

# Base probability of a character, before any counts are interpolated in.
UNIFORM_PROBABILITY = 1 / 256

# Log ratios are summed as fixed-point integers, so summation order cannot change a verdict.
FIXED_POINT_SCALE = 10**6

# Variance floor that keeps calibration finite when all examples of a verdict have the same score.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram models and their calibration.

    A context has up to `order` characters and is used if seen at least `min_context_count` times.
    One in `calibration_folds` distinct examples is held out from training for calibration.
    """

    order: int = 4
    min_context_count: int = 3
    calibration_folds: int = 5
    block_probability: float = 0.9


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    examples: DataFrame | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `p_block` per page.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is
    blocked when `p_block` is at least `block_probability`. The models are trained on `examples`
    (`url`, `verdict`), which defaults to all pages matched by a rule. Training URLs are
    deduplicated, and a URL with both verdicts counts as blocked.

    A URL that is null or lacks '://' has an empty host and path, no score, and is allowed. If there
    are too few examples to fit and calibrate both models, `p_block` is null and only rules can
    block a page.
    """
    pages_df = _with_matching_rule(_parse_urls(pages, "page_id"), rules)
    examples_df = pages_df if examples is None else _parse_urls(examples, "verdict")
    unlabelled_df = pages_df.select(
        "address", F.lit(None).cast("string").alias("verdict")
    )
    labelled_df = examples_df.select("address", "verdict").filter(
        F.col("verdict").isin(*VERDICTS)
    )
    addresses = stored(
        labelled_df.unionByName(unlabelled_df)
        .filter("address <> ''")
        .groupBy("address")
        .agg(F.max("verdict").alias("label"))
        .withColumn("url_key", fingerprint(F.col("address")))
        .withColumn(
            "held_out", F.pmod(F.xxhash64("address"), settings.calibration_folds) == 0
        )
    )
    scores = lookup(_score_addresses(addresses, settings))
    scored_df = pages_df.withColumn("url_key", fingerprint(F.col("address"))).join(
        scores, "url_key", "left"
    )
    p_block = _calibrated_block_probability(scores)
    prediction = F.when(p_block >= settings.block_probability, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("verdict", prediction).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "log_ratio",
        p_block.alias("p_block"),
    )


def _parse_urls(df: DataFrame, keep_col: str) -> DataFrame:
    """Parse `url` into `host`, `path` and the model input `address` (host, path and query)."""
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    address = F.concat(host, path, query)
    return df.select(
        keep_col, host.alias("host"), path.alias("path"), address.alias("address")
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            host_matches & F.col("path").startswith(rule.path), outcome
        )
    return urls.withColumn("chosen", best_match).select(*urls.columns, "chosen.*")


def _score_addresses(addresses: DataFrame, settings: ModelSettings) -> DataFrame:
    """Compute each address's mean log-likelihood ratio over its characters and end marker."""
    padded = F.concat(F.lit(START * settings.order), "address", F.lit(END))
    ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{settings.order + 1}}}))."), 1
    )
    ngrams_df = addresses.select(
        "url_key", "label", "held_out", F.explode(ngrams).alias("gram")
    )
    counts = ngrams_df.groupBy("gram").agg(
        *[
            F.count_if(~F.col("held_out") & (F.col("label") == v)).alias(v)
            for v in VERDICTS
        ]
    )
    ratios_df = lookup(_compute_ngram_log_ratios(stored(counts), settings))
    mean = F.sum("units") / F.count("*") / FIXED_POINT_SCALE
    by_address = ngrams_df.join(ratios_df, "gram").groupBy(
        "url_key", "label", "held_out"
    )
    return by_address.agg(mean.alias("log_ratio"))


def _compute_ngram_log_ratios(counts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character.

    Witten-Bell smoothing interpolates successively longer contexts. A model skips contexts it has
    seen too rarely, so the effective order varies by n-gram and between the two models.
    """
    suffixes_df = (
        counts.withColumn(
            "order", F.explode(F.sequence(F.lit(0), F.lit(settings.order)))
        )
        .withColumn("tail", F.right("gram", F.col("order") + 1))
        .withColumn("context", F.left("tail", "order"))
    )
    suffix_counts = suffixes_df.groupBy("context", "tail").agg(
        *[F.sum(v).alias(f"{v}_seen") for v in VERDICTS]
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *[F.sum(f"{v}_seen").alias(f"{v}_total") for v in VERDICTS],
        *[F.count_if(F.col(f"{v}_seen") > 0).alias(f"{v}_kinds") for v in VERDICTS],
    )
    model_df = lookup(
        suffix_counts.join(lookup(context_counts), "context").drop("context")
    )
    order_stats = F.struct("order", *model_df.drop("tail").columns)
    ngram_stats = suffixes_df.join(model_df, "tail").groupBy("gram")
    ngram_stats = ngram_stats.agg(
        F.sort_array(F.collect_list(order_stats)).alias("levels")
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(p_lower: Column, stats: Column) -> Column:
            count, total, n_types = (
                stats[f"{verdict}_{name}"] for name in ("seen", "total", "kinds")
            )
            has_support = total >= max(settings.min_context_count, 1)
            return F.when(
                has_support, (count + n_types * p_lower) / (total + n_types)
            ).otherwise(p_lower)

        return F.ln(F.aggregate("levels", F.lit(UNIFORM_PROBABILITY), interpolate))

    log_ratio = log_probability("block") - log_probability("allow")
    return ngram_stats.select(
        "gram", F.round(log_ratio * FIXED_POINT_SCALE).cast("long").alias("units")
    )


def _calibrated_block_probability(scores: DataFrame) -> Column:
    """Build an expression that maps `log_ratio` to the probability of the block class.

    The held-out scores of the two verdicts are modelled as normal distributions with equal priors
    and a shared variance, which yields a logistic function.
    """
    held_out_score = F.when(F.col("held_out"), F.col("log_ratio"))
    moments = (
        scores.groupBy("label")
        .agg(
            F.avg(held_out_score).alias("mean"),
            F.var_pop(held_out_score).alias("variance"),
            F.bool_or(~F.col("held_out")).alias("fitted"),
        )
        .filter("label IS NOT NULL AND fitted AND mean IS NOT NULL")
        .collect()
    )
    if len(moments) < len(VERDICTS):
        return F.lit(None).cast("double")
    allowed, blocked = sorted(moments)
    variance = max((allowed.variance + blocked.variance) / 2, MIN_VARIANCE)
    slope = max(blocked.mean - allowed.mean, 0) / variance
    log_odds = slope * (F.col("log_ratio") - (allowed.mean + blocked.mean) / 2)
    return F.round(1 / (1 + F.exp(-log_odds)), 9)
