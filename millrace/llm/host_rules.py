"""Document quality rules and host-level blocking, implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
)

from millrace.llm.spread import stored, join_group_stats
from millrace.llm.words import WORD_PATTERN, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"

# Failure conditions, as SQL predicates on the columns produced by ``compute_text_stats``.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 80 * n_lines",
}

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


def apply_host_rules(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Check every ``(doc_id, text)`` against ``rules`` and block hosts with a high failure rate.

    Each host's failure rate is shrunk towards the global rate by a beta prior fitted across hosts, so a few bad pages
    don't block a small host. Returns one row per input row with the ``compute_text_stats`` columns, the names of its
    ``failed_rules``, ``host``, ``host_docs``, the smoothed ``host_failure_rate``, ``host_blocked`` (the rate exceeds
    ``max_failure_rate``) and ``kept`` (no rule failed and the host is not blocked).

    Null text is treated as empty. Documents with a null host are checked against the rules only. Duplicate rows are
    counted separately. Other columns are ignored.
    """
    failed_rules = concat_ws(
        ",", *(when(expr(rules[name]), name) for name in sorted(rules))
    )
    text_stats = compute_text_stats(docs.select("doc_id", host.alias("host"), "text"))
    checked_docs = stored(text_stats.withColumn("failed_rules", failed_rules))

    aggregations = count("*").alias("host_docs"), count_if(
        col("failed_rules") != ""
    ).alias("failures")
    host_counts = stored(checked_docs.groupBy("host").agg(*aggregations))
    alpha, beta = fit_beta_prior(host_counts.filter("host IS NOT NULL"))
    smoothed_rate = when(
        col("host").isNotNull(),
        (col("failures") + alpha) / (col("host_docs") + alpha + beta),
    )
    host_stats = host_counts.select(
        "host",
        "host_docs",
        smoothed_rate.alias("host_failure_rate"),
        coalesce(smoothed_rate > max_failure_rate, lit(False)).alias("host_blocked"),
    )
    enriched_docs = join_group_stats(checked_docs, host_stats, "host", "host_docs")
    return enriched_docs.withColumn(
        "kept", (col("failed_rules") == "") & ~col("host_blocked")
    )


def extract_domain(url_or_host: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``. Non-URL values are treated as hostnames."""
    host = coalesce(try_parse_url(url_or_host, lit("HOST")), url_or_host)
    return nullif(regexp_replace(lower(trim(host)), r"^www\.", ""), lit(""))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior ``(alpha, beta)`` to host failure rates by the method of moments (Kleinman, 1973).

    Only the variance of ``failures / host_docs`` in excess of sampling noise is attributed to host differences.
    """
    n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sum_sq_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(host_docs)",
            "sum(failures)",
            "sum(pow(host_docs, 2))",
            "sum(pow(failures, 2) / host_docs)",
        ).first()
    )
    mean = n_failures / n_docs if n_docs else 0.0
    prior_weight = MAX_PRIOR_WEIGHT
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        overdispersion = (weighted_sum_sq_rates - n_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        if overdispersion > 0:
            max_overdispersion = n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
            prior_weight = min(
                max(max_overdispersion / overdispersion - 1, MIN_PRIOR_WEIGHT),
                MAX_PRIOR_WEIGHT,
            )
    return mean * prior_weight, (1 - mean) * prior_weight


def compute_text_stats(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the statistics used by the quality rules.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated
    trigram). Sorting each document's trigrams makes duplicates adjacent, which avoids a shuffle.
    """
    passthrough_columns = [name for name in df.columns if name != "text"]
    text = coalesce("text", lit(""))
    words = col("words")
    trigrams = col("windows")
    repeat_starts = col("starts")

    def get_phrase(index: Column) -> Column:
        return get(trigrams, index)["phrase"]

    def build_trigram(word: Column, index: Column) -> Column:
        return struct(
            concat_ws(" ", words[index], words[index + 1], word).alias("phrase"),
            index.alias("start"),
        )

    def is_repeated(trigram: Column, index: Column) -> Column:
        return (trigram["phrase"] == get_phrase(index - 1)) | (
            trigram["phrase"] == get_phrase(index + 1)
        )

    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(repeat_starts, index - 1), lit(3))

    tokenized_df = df.withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    trigrams_df = tokenized_df.withColumn(
        "windows", sort_array(transform(F.slice(words, 3, size(words)), build_trigram))
    )
    repeats_df = trigrams_df.withColumn(
        "starts", sort_array(F.filter(trigrams, is_repeated)["start"])
    )
    stats = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(
            transform(repeat_starts, count_newly_covered),
            lit(0),
            lambda acc, x: acc + x,
        ),
    }
    return repeats_df.select(
        *passthrough_columns,
        *(stat.cast("long").alias(name) for name, stat in stats.items()),
    )
