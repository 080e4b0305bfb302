"""Document-level and host-level quality filtering, using only built-in Spark functions.

If most of a host's documents fail the rules, the entire host is rejected, since its other pages tend to be
low-quality content that the rules miss. Failure rates are shrunk towards a beta prior fitted to all hosts, so
that a small host is not rejected over a few bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import bind
from skytally.llm.frames import row_key, store, text_or_empty, unique_column_name
from skytally.sizing import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents. It would be infinite if hosts differed only by chance.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0
# Maximum size of the bitmap of failed text hashes, in 64-bit words. Saturation costs time but never affects results.
BITMAP_WORDS = 2**18


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; violating any of the first four counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    window_words: int = 5
    max_host_rate: float = 0.5


def build_quality_report(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row, with its text statistics, its host's smoothed failure rate and a ``kept`` flag.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated n-gram). A document is kept
    unless it is ``base_failed`` (too short or too repetitive) or its ``host_rate`` exceeds the threshold.

    A null or empty text has no words and fails. A document with a null host has no rate and is evaluated on its own.
    Duplicate rows each count towards their host, ids may be null, and a value exactly at a threshold passes.
    """
    return (
        _evaluate_quality_rules(docs, host, rules).select("row.doc_id", "*").drop("row")
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `build_quality_report` marks as kept, unchanged.

    To avoid shuffling the texts, a bitmap of failed text hashes is broadcast, and only rows that match it are
    re-evaluated in place. Rejected hosts are also broadcast, unless there are too many.
    """
    rejected_docs = store(
        _evaluate_quality_rules(docs, host, rules).filter(~F.col("kept"))
    )
    rejected_hosts = store(
        rejected_docs.filter(F.col("host_rate") > rules.max_host_rate)
        .select("host")
        .distinct()
    )
    word_col, bits_col, host_key = (
        unique_column_name(docs, name) for name in ("word", "bits", "rejected")
    )

    def get_bitmap_position(text_hash: Column) -> tuple[Column, Column]:
        return F.pmod(
            F.shiftright(text_hash, 6), F.lit(BITMAP_WORDS)
        ), text_hash.bitwiseAND(63).cast("int")

    failed_word, failed_bit = get_bitmap_position(F.col("row.text_hash"))
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), failed_bit))
    bitmap = (
        rejected_docs.filter("base_failed")
        .groupBy(failed_word)
        .agg(bitmask)
        .toDF(word_col, bits_col)
    )

    probe_word, probe_bit = get_bitmap_position(row_key()["text_hash"])
    fails = bind(
        _compute_text_stats(text_or_empty(), rules.window_words),
        lambda stats: _fails_base_rules(stats, rules),
    )
    passes = F.when(F.bit_get(bits_col, probe_bit) == 1, ~fails).otherwise(True)
    valid_docs = (
        docs.join(F.broadcast(bitmap), probe_word == F.col(word_col), "left")
        .filter(passes)
        .drop(word_col, bits_col)
    )
    return valid_docs.join(
        broadcast_if_small(rejected_hosts.toDF(host_key)),
        F.col(host) == F.col(host_key),
        "left_anti",
    )


def estimate_host_failure_rates(host_stats: DataFrame) -> DataFrame:
    """Return (host, host_rate), the posterior mean failure rate, for each row of (host, documents, failures)."""
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    posterior_mean = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return host_stats.select("host", posterior_mean.alias("host_rate"))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return its mean and strength (alpha + beta).

    Hosts are weighted equally, so a very large one cannot dominate the prior. Binomial sampling variance
    is subtracted first, leaving the true between-host variance.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise_factor = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return 0.0, MIN_PRIOR_STRENGTH
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * noise_factor
    strength = (
        bernoulli_var * (1 - noise_factor) / excess_var - 1
        if excess_var > 1e-12
        else MAX_PRIOR_STRENGTH
    )
    return mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def _evaluate_quality_rules(
    docs: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    stats = F.inline(F.array(_compute_text_stats(text_or_empty(), rules.window_words)))
    doc_stats = store(docs.select(row_key(), stats, F.col(host).alias("host")))

    def exceeds_percent(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > max_percent * F.col(total_col)

    base_failed = _fails_base_rules(F.struct("n_words", "n_repeat_words"), rules)
    any_failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbol_percent, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    agg_exprs = F.count("*").alias("documents"), F.count_if(any_failed).alias(
        "failures"
    )
    # Both sides of the join are materialized, so Spark can broadcast a small host table or split a skewed partition.
    host_stats = store(
        doc_stats.filter(F.col("host").isNotNull()).groupBy("host").agg(*agg_exprs)
    )
    host_passed = F.coalesce(F.col("host_rate") <= rules.max_host_rate, F.lit(True))
    return doc_stats.join(
        estimate_host_failure_rates(host_stats), "host", "left"
    ).select(
        *doc_stats.drop("host", "n_lines").columns,
        base_failed.alias("base_failed"),
        (~base_failed & host_passed).alias("kept"),
        "host",
        "host_rate",
    )


def _fails_base_rules(stats: Column, rules: QualityRules) -> Column:
    n_words = stats["n_words"]
    return (n_words < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
    )


def _compute_text_stats(text: Column, ngram_size: int) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs at least twice. Requires more than `ngram_size` words."""
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                F.get(sorted_ngrams, i - 1)["phrase"],
                F.get(sorted_ngrams, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.get(dup_starts, i + 1) - start, F.lit(ngram_size)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    ngrams = F.transform(
        starts,
        lambda s: F.struct(
            F.concat_ws(" ", *get_ngram(s)).alias("phrase"), s.alias("start")
        ),
    )
    # If all hashes are distinct then so are the n-grams, which lets most texts skip the sort.
    n_distinct_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
    )
    exact_count = bind(
        bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(n_distinct_hashes > F.size(words) - ngram_size, 0).otherwise(
        exact_count
    )
