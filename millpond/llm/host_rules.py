"""Rule-based quality filtering of documents and their hosts, implemented entirely in Spark SQL.

Each host's rule failure rate is shrunk towards the mean host rate using a beta prior fitted to all hosts, so that
a small host is not rejected because of a few bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from millpond.llm.staging import Staging

_WORD = r"r'[^\x20\x09-\x0D]+'"
_SYMBOLS = "r'[#*$%&|<>]+'"

# Prior weight bounds, in documents: at least that of a uniform prior, and finite even if all hosts have the same rate.
_MIN_PRIOR_WEIGHT = 2.0
_MAX_PRIOR_WEIGHT = 10_000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Quality thresholds. The first two reject a document outright; violating any of the four counts against its host.

    A host is rejected if its pass rate is below ``min_pass_ratio`` times the mean host pass rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    min_pass_ratio: float = 0.6


def compute_text_metrics(docs: DataFrame, host_expr: str = "source") -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and the following metrics over its full text, without a shuffle.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total length in code points
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice
    """
    texts = docs.select(
        "doc_id", expr(host_expr).alias("host"), expr("coalesce(text, '') AS text")
    )
    tokenized = texts.selectExpr(
        "doc_id",
        "host",
        f"regexp_extract_all(text, {_WORD}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {_WORD}) AS lines",
        f"octet_length(text) - octet_length(regexp_replace(text, {_SYMBOLS}, '')) AS n_symbols",
    )
    metrics = tokenized.selectExpr(
        "doc_id",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "words",
    )
    return _count_repeated_words(metrics)


def apply_rules(
    docs: DataFrame,
    staging: Staging,
    rules: RuleThresholds = RuleThresholds(),
    host_expr: str = "source",
) -> DataFrame:
    """Return :func:`compute_text_metrics` plus ``base_failed``, ``rule_failed``, a smoothed ``host_rate`` and ``kept``.

    A document is kept unless it is too short or too repetitive (``base_failed``) or its host is rejected.
    ``host_expr`` is a SQL expression, such as ``try_parse_url(url, 'HOST')``. Only metrics are staged and joined, never
    the text.

    Each row is evaluated and counted independently, even if its id is null or duplicated. Null text is treated as empty
    and is therefore too short. Null hosts are grouped as one unknown host. A value equal to its threshold passes. Other
    columns are ignored, and empty input gives an empty result.
    """
    fails_base = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    fails_format = f"""100 * n_symbols > {rules.max_symbols_per_100_words} * n_words
                     OR 100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines"""
    flagged = staging.save(compute_text_metrics(docs, host_expr)).selectExpr(
        "*",
        f"{fails_base} AS base_failed",
        f"{fails_base} OR {fails_format} AS rule_failed",
    )
    kept_expr = f"1 - host_rate >= {rules.min_pass_ratio}D * (1 - typical_rate) AS kept"
    host_results = staging.save(
        host_rates(flagged, staging).selectExpr(
            "host AS rated_host", "host_rate", kept_expr
        )
    )
    joined = flagged.join(host_results, expr("host <=> rated_host")).drop("rated_host")
    return joined.withColumn("kept", expr("kept AND NOT base_failed"))


def host_rates(flagged: DataFrame, staging: Staging) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` into counts, the prior ``typical_rate`` and the smoothed ``host_rate``."""
    counts = flagged.groupBy("host").agg(
        count("*").alias("n_docs"), count_if("rule_failed").alias("n_failed")
    )
    hosts = staging.save(counts)
    mean, prior_weight = _beta_prior(hosts)
    posterior_mean = (col("n_failed") + mean * prior_weight) / (
        col("n_docs") + prior_weight
    )
    return hosts.withColumns({"typical_rate": lit(mean), "host_rate": posterior_mean})


def _beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight (in documents) by the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. The expected sampling variance is
    subtracted from the observed variance of their rates.
    """
    moments = (
        "avg(n_failed / n_docs)",
        "var_samp(n_failed / n_docs)",
        "avg(1 / n_docs)",
    )
    mean, variance, mean_inverse_size = (
        value or 0.0 for value in hosts.selectExpr(*moments).first()
    )
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    if excess_variance <= 0:
        return mean, _MAX_PRIOR_WEIGHT
    prior_weight = mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1
    return mean, min(max(prior_weight, _MIN_PRIOR_WEIGHT), _MAX_PRIOR_WEIGHT)


def _count_repeated_words(df: DataFrame) -> DataFrame:
    """Replace the ``words`` column with ``n_repeat_words``.

    Trigrams are sorted as integer keys, with the hash in the high bits and the position in the low bits. The few that
    share a hash with a neighbour are then sorted and compared by text. Each array read inside a lambda is referenced
    more than once, which prevents Spark from inlining it and recomputing it for every element.
    """
    position = "int(key & 4294967295)"
    column_exprs = {
        "keys": """sort_array(transform(array_repeat(0, size(words) - 2),
                       (unused, i) -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 32) | i))""",
        "suspects": """filter(keys, (key, i) -> shiftright(key, 32)
                           IN (shiftright(get(keys, i - 1), 32), shiftright(get(keys, i + 1), 32)))""",
        "windows": f"""sort_array(transform(suspects, key -> struct(
                           shiftright(key, 32) AS hash,
                           concat_ws(' ', words[{position}], words[{position} + 1], words[{position} + 2]) AS text,
                           {position} AS position)))""",
        "starts": """sort_array(filter(windows,
                         (own, i) -> own.text IN (get(windows, i - 1).text, get(windows, i + 1).text)).position)""",
        "n_repeat_words": """aggregate(transform(starts, (start, i) -> least(3, get(starts, i + 1) - start)),
                                       0L, (total, n) -> total + n)""",
    }
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df.drop("words", "keys", "suspects", "windows", "starts")
