"""Document quality rules and host-level blocking.

If most of a host's pages fail the rules, its passing pages are rejected too. A raw failure rate is unreliable
for a host with few pages, so rates are shrunk towards a beta prior fitted across all hosts.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import literal, named_columns
from tillmark.llm.signals import count_signals
from tillmark.llm.tasks import map_blocks
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize

# Count columns that rules can reference.
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
)

# Each rule is a SQL predicate that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "100 * n_symbols > 25 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "100 * n_upper > 50 * word_chars",
    "numbers": "100 * n_digits > 50 * word_chars",
}

# Bounds on the prior's weight, in documents, for corpora whose host failure rates are all similar or all extreme.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0
_HOST_EXPR = r"nullif(regexp_replace(lower(coalesce(try_parse_url(source, 'HOST'), trim(source))), r'^www\.', ''), '')"


class BetaPrior(NamedTuple):
    """Prior on a host's failure rate, with pseudo-counts of ``alpha`` failing and ``beta`` passing documents."""

    alpha: float
    beta: float


def check_documents(
    docs: DataFrame, rules: Mapping[str, str] = RULES, source_column: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``host``, the :data:`SIGNALS` and the names of the ``failed_rules`` for each row.

    ``source_column`` contains a URL or a host name; case and a leading ``www.`` are ignored.
    """
    with_source = docs.select(
        "doc_id", "text", F.col(source_column).cast("string").alias("source")
    )
    with_signals = map_blocks(
        with_source.selectExpr(
            "bigint(doc_id) AS doc_id", f"{_HOST_EXPR} AS host", "text"
        ),
        lambda block: count_signals(block["text"]),
        ", ".join(
            ["doc_id long", "host string", *(f"{name} long" for name in SIGNALS)]
        ),
    )
    failure_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return with_signals.selectExpr(
        "*",
        f"CAST(array_compact(array({failure_exprs})) AS array<string>) AS failed_rules",
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial prior to each host's ``n_docs`` and ``n_failed`` by the method of moments.

    Hosts are weighted equally, so one very large host cannot dominate the prior.
    """
    mean, variance, sampling_noise = hosts.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    # Estimate the between-host variance that sampling noise does not explain.
    overdispersion = (
        (variance / (mean * (1 - mean)) - sampling_noise) / (1 - sampling_noise)
        if variance and sampling_noise < 1
        else 0.0
    )
    weight = (
        min(max(1 / overdispersion - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if overdispersion > 0
        else _STRONGEST_PRIOR
    )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate :func:`check_documents` by ``host`` into counts, smoothed ``host_failure_rate`` and ``host_blocked``."""
    count_aggs = named_columns(
        n_docs="count(*)", n_failed="count_if(size(failed_rules) > 0)"
    )
    hosts = materialize(
        checked_docs.filter("host IS NOT NULL").groupBy("host").agg(*count_aggs),
        "hosts",
    )
    alpha, beta = fit_prior(hosts)
    rate_expr = f"(n_failed + {literal(alpha)}) / (n_docs + {literal(alpha + beta)})"
    return hosts.selectExpr(
        "*",
        f"{rate_expr} AS host_failure_rate",
        f"{rate_expr} > {literal(max_failure_rate)} AS host_blocked",
    )


def apply_host_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    source_column: str = "source",
) -> DataFrame:
    """Add host results to :func:`check_documents`, setting ``kept`` if a row passes and its host is not blocked.

    Each input row produces one output row, including duplicates and rows with a null id. Other columns are ignored.
    Null text counts as zero words. A row without a source has no host, so only the document rules apply to it.
    """
    checked_docs = materialize(check_documents(docs, rules, source_column), "checked")
    host_results = evaluate_hosts(checked_docs, max_failure_rate).select(
        "host", "host_failure_rate", "host_blocked"
    )
    return lookup_join(checked_docs, host_results, "host", "left").selectExpr(
        *checked_docs.columns,
        "host_failure_rate",
        "host_blocked IS TRUE AS host_blocked",
        "size(failed_rules) = 0 AND host_blocked IS NOT TRUE AS kept",
    )
