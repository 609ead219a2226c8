"""Classify URLs as allowed or blocked using rules, falling back to a character language model.

Rule-labelled URLs train two Markov models, one for allowed and one for blocked URLs. Unmatched URLs
are classified by their per-character log-likelihood ratio (blocked vs. allowed), calibrated on
held-out labelled URLs. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.llm.rows import pack_rows, unpack_rows
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import save

ALLOW, BLOCK = VERDICTS = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_AUTHORITY_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Uniform prior probability of a character, shared by both models.
_BASE_PROBABILITY = 1 / 256


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    order: int = 4,
    min_context_count: int = 3,
    calibration_share: float = 0.2,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches URLs on its host or any subdomain by path
    prefix. The longest match wins, and block rules win ties. A URL with no matching rule is blocked
    if its probability exceeds ``threshold``. The models use up to ``order`` characters of context,
    backing off from contexts seen fewer than ``min_context_count`` times.

    Null URLs and those without ``://`` have an empty host and path, match no rule and fall back to
    the model. Long URLs are not truncated, and URLs are deduplicated before training. Unless the
    rules label examples of both verdicts, the model allows everything. Rules with a null host or an
    unknown verdict are ignored. Output columns overwrite input columns of the same name.
    """
    packed = pack_rows(pages, url=F.coalesce(F.col(url_col).cast("string"), F.lit("")))
    is_held_out = F.pmod(F.xxhash64("url"), 1000) < 1000 * calibration_share
    urls = save(_apply_rules(packed.select("url").distinct(), rules)).rows
    scored = save(
        _with_scores(urls.withColumn("held_out", is_held_out), order, min_context_count)
    )

    log_odds = _calibrate_log_odds(scored.rows)
    joined = lookup_join(packed, scored, ["url"]).withColumn(
        "chance", 1 / (1 + F.exp(-log_odds))
    )
    model_verdict = F.when(F.col("chance") > threshold, BLOCK).otherwise(ALLOW)
    return unpack_rows(
        joined,
        host=_extract_host(F.col("url")),
        path=_path(F.col("url")),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", model_verdict),
        block_probability=F.col("chance"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(url, _AUTHORITY_AND_PATH, 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, _AUTHORITY_AND_PATH, 2)


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its best matching ``rule`` and ``verdict``, null if none matches."""
    valid_rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(
        "verdict",
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    rules_checkpoint = save(valid_rules, depth=F.max(F.size(F.split("domain", r"\."))))
    depths = range(1, (rules_checkpoint.metrics["depth"] or 1) + 1)
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in depths))
    )
    parsed = urls.withColumns(
        {"host": _extract_host(F.col("url")), "path": _path(F.col("url"))}
    )
    parsed = parsed.withColumn("domain", F.explode(domains))
    candidates = lookup_join(parsed, rules_checkpoint, ["domain"], "left")

    rule = F.concat("domain", "prefix").alias("rule")
    rule_match = F.when(
        F.startswith("path", "prefix"), F.struct(F.length(rule), "verdict", rule)
    )
    best_matches = candidates.groupBy("url").agg(F.max(rule_match).alias("best"))
    return best_matches.select("url", "best.rule", "best.verdict")


def _with_scores(urls: DataFrame, order: int, min_context_count: int) -> DataFrame:
    """Add ``score``, the mean per-character log-likelihood ratio of blocked to allowed."""
    padded = F.concat(F.lit(_START * order), _ascii_lower(F.col("url")), F.lit(_END))
    ngram_array = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    # Use a hash as the join key to avoid copying long URLs onto every n-gram row.
    keyed = urls.withColumn("key", F.unhex(F.md5("url")))
    ngrams = keyed.select(
        "key", "verdict", "held_out", F.explode(ngram_array).alias("gram")
    )

    counts = (
        F.count_if((F.col("verdict") == v) & ~F.col("held_out")).alias(v)
        for v in VERDICTS
    )
    ratios = _log_ratios(
        save(ngrams.groupBy("gram").agg(*counts)).rows, order, min_context_count
    )
    scored_ngrams = lookup_join(ngrams.select("key", "gram"), ratios, ["gram"])
    scores = scored_ngrams.groupBy("key").agg(F.avg("log_ratio").alias("score"))
    return keyed.join(scores, "key").drop("key")


def _log_ratios(
    ngram_counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the blocked-to-allowed ``log_ratio`` for the last character of each ``gram``.

    Uses Witten-Bell smoothing: each context is interpolated with the next shorter one, weighted by
    the number of distinct characters seen after it (Witten and Bell, 1991).
    """
    length = F.col("length")
    lengths = F.sequence(F.lit(0), F.lit(order))
    levels = ngram_counts.withColumn("length", F.explode(lengths)).withColumns(
        {
            "context": F.col("gram").substr(order + 1 - length, length),
            "next": F.substring("gram", -1, 1),
        }
    )
    observed = levels.filter(F.col(ALLOW) + F.col(BLOCK) > 0).groupBy("context", "next")
    counts = save(observed.agg(*(F.sum(v).alias(v) for v in VERDICTS)))
    context_stats = counts.rows.groupBy("context").agg(
        *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
        *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
    )
    joined = lookup_join(levels.drop(*VERDICTS), counts, ["context", "next"], "left")
    joined = lookup_join(joined, context_stats, ["context"], "left").fillna(0)
    level_stats = F.struct("length", *VERDICTS, *context_stats.columns[1:])
    chains = joined.groupBy("gram").agg(
        F.sort_array(F.collect_list(level_stats)).alias("chain")
    )

    def probability(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            num_distinct = level[f"{verdict}_kinds"]
            smoothed = (level[verdict] + num_distinct * backoff_prob) / (
                total + num_distinct
            )
            return F.when(total >= max(min_context_count, 1), smoothed).otherwise(
                backoff_prob
            )

        return F.aggregate("chain", F.lit(_BASE_PROBABILITY), interpolate)

    return chains.select(
        "gram", F.log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
    )


def _calibrate_log_odds(scored: DataFrame) -> Column:
    """Return the log-odds of being blocked, fitting a Gaussian to each verdict's held-out scores.

    The variance is pooled, so the log-odds are linear in the score. Falls back to the raw score if
    there are too few held-out URLs to separate the classes.
    """
    score = F.when(F.col("held_out"), F.col("score"))
    summary = scored.groupBy("verdict").agg(
        F.count(score).alias("n"),
        F.avg(score).alias("mean"),
        F.var_pop(score).alias("variance"),
    )
    allowed, blocked = map(
        {row.verdict: row for row in summary.collect()}.get, VERDICTS
    )
    if not allowed or not blocked:
        return F.lit(-math.inf)
    if not (allowed.variance and blocked.variance and blocked.mean > allowed.mean):
        return F.col("score")
    sum_of_squares = allowed.n * allowed.variance + blocked.n * blocked.variance
    variance = sum_of_squares / (allowed.n + blocked.n)
    centred = F.col("score") - (allowed.mean + blocked.mean) / 2
    return centred * (blocked.mean - allowed.mean) / variance + math.log(
        blocked.n / allowed.n
    )
