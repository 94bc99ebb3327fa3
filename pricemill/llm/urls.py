"""URL classification by explicit allow/block rules, falling back to a learned tree of path templates."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
)

from pricemill.llm.expressions import bind, count_matches, text_or_empty
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.session import materialize

# Keywords typical of gambling, pharmaceutical and adult spam.
SPAM_WORDS = ("adult", "bets", "casino", "jackpot", "pills", "porn", "spam", "viagra")

_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_IDENTIFIER_PATTERN = r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![0-9a-z])"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"


class UrlRule(NamedTuple):
    """An allow or block rule that matches the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalizing each host's paths into templates and deciding which templates to block.

    Numbers and identifiers in a path are first replaced with ``{n}`` and ``{id}``. Then, at each level, a segment
    stays literal if all URLs under its parent share it, or if it has at least ``min_urls`` URLs and its label rate
    differs from its siblings' by at least ``min_z`` standard errors. All other siblings and their subtrees are
    merged into the wildcard ``*``. At ``max_depth``, the remainder of the path is treated as one segment.

    A template's purity is its unwanted-label rate, smoothed with ``prior_labels`` pseudo-counts at the rate of the
    rest of its host, which is itself smoothed towards the global rate. A purity of ``block_purity`` or more blocks it.
    """

    min_urls: int = 5
    min_z: float = 3.0
    max_depth: int = 8
    prior_labels: float = 4.0
    block_purity: float = 0.75


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every page.

    ``is_unwanted`` is a boolean label, null for unlabelled pages. The longest matching rule sets the verdict,
    with ties broken by list order. If no rule matches, the verdict is based on the template's purity.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated. Duplicate rows
    are each counted and preserved, and ids may be null. Without labels, only rules can block a URL. Empty
    input gives empty output.
    """
    parsed = pages.select(
        "page_id", *split_url("url"), is_unwanted.alias("label")
    ).withColumn("shape", _normalize_path())
    path_counts = parsed.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("unwanted"),
    )
    templates = materialize(
        _with_purity(_generalize_paths(materialize(path_counts), config), config)
    )
    learned_verdict = when(col("purity") >= config.block_purity, "block").otherwise(
        "allow"
    )
    return (
        broadcast_or_salted_join(
            parsed.drop("label"),
            templates,
            ["host", "shape"],
            compute_salt("page_id", "path"),
        )
        .withColumn("fit", _longest_matching_rule(rules))
        .withColumn("verdict", coalesce("fit.verdict", learned_verdict))
        .select("page_id", "host", "path", "fit.rule", "verdict", "template", "purity")
    )


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` without query or fragment."""
    host, path = (
        regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def looks_like_junk(
    html: Column | str, min_chars: int = 100, max_symbol_ratio: float = 0.1
) -> Column:
    """Flag pages whose visible text is too short, is punctuation-heavy or has a spam word. Null if ``html`` is null.

    This is a weak label that is often wrong for individual pages, so only whole templates are blocked.
    """

    def is_junk(text: Column) -> Column:
        is_symbol_heavy = count_matches(
            text, r"[\p{P}\p{S}]"
        ) > max_symbol_ratio * length(text)
        return (
            (length(text) < min_chars)
            | is_symbol_heavy
            | text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
        )

    return bind(
        regexp_replace(regexp_replace(html, _MARKUP_PATTERN, " "), r"&#?\w{1,8};", "&"),
        is_junk,
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_path() -> Column:
    """Replace identifiers and numbers in ``path`` with placeholders."""
    return regexp_replace(
        regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _generalize_paths(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add the ``template`` of each normalized path, traversing all hosts' path trees together, level by level."""
    paths = paths.withColumns(
        {"segments": split("shape", "/", config.max_depth + 1), "template": lit("")}
    )
    depth = paths.agg(F.max(size("segments"))).first()[0] or 0
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    for level in range(1, depth):
        paths = paths.withColumn("segment", get("segments", level))
        branches = materialize(
            paths.filter("segment IS NOT NULL").groupBy(branch_keys).agg(*_sum_counts())
        )
        parents = materialize(branches.groupBy(parent_keys).agg(*_sum_counts("all_")))
        literal_branches = broadcast_or_salted_join(
            branches, parents, parent_keys, compute_salt("segment")
        ).filter(_is_distinct_branch(config))
        extended_template = concat("template", lit("/"), coalesce("name", lit("*")))
        paths = materialize(
            broadcast_or_salted_join(
                paths,
                materialize(
                    literal_branches.selectExpr(*branch_keys, "segment AS name")
                ),
                branch_keys,
                compute_salt("shape"),
            )
            .withColumn(
                "template",
                when(isnull("segment"), col("template")).otherwise(extended_template),
            )
            .drop("name")
        )
    return paths.select("host", "shape", "template", *_COUNT_COLUMNS)


def _is_distinct_branch(config: TemplateTreeConfig) -> Column:
    """Check whether a branch has no siblings or differs from them under a two-proportion z-test."""
    z_squared = expr("""
        try_divide(
            all_labelled * pow(double(unwanted) * all_labelled - double(labelled) * all_unwanted, 2),
            double(labelled) * (all_labelled - labelled) * all_unwanted * (all_labelled - all_unwanted))
    """)
    is_significant = (col("urls") >= config.min_urls) & (z_squared >= config.min_z**2)
    return (col("urls") == col("all_urls")) | is_significant


def _with_purity(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    def smoothed_rate(
        n_unwanted: Column, n_labelled: Column, prior: Column | float
    ) -> Column:
        return (n_unwanted + config.prior_labels * prior) / (
            n_labelled + config.prior_labels
        )

    templates = materialize(paths.groupBy("host", "template").agg(*_sum_counts()))
    hosts = materialize(templates.groupBy("host").agg(*_sum_counts("all_")))
    global_rate = (
        hosts.agg(
            smoothed_rate(F.sum("all_unwanted"), F.sum("all_labelled"), 0.0)
        ).first()[0]
        or 0.0
    )
    host_prior = smoothed_rate(
        expr("all_unwanted - unwanted"), expr("all_labelled - labelled"), global_rate
    )
    purities = broadcast_or_salted_join(
        templates, hosts, ["host"], compute_salt("template")
    ).select(
        "host",
        "template",
        smoothed_rate(col("unwanted"), col("labelled"), host_prior).alias("purity"),
    )
    return broadcast_or_salted_join(
        paths.drop(*_COUNT_COLUMNS),
        materialize(purities),
        ["host", "template"],
        compute_salt("shape"),
    )
