"""Filter crawl URLs by explicit rules first, then by a tree of path templates learned per host.

Paths are converted to templates one segment at a time, with numbers and ids replaced by wildcards.
Under each node, branches that are rare, or whose rate of unwanted pages does not differ
significantly from their siblings', merge into ``*``; the rest are bucketed by that rate and merged
per bucket. A template is blocked if its smoothed rate of unwanted pages is high.

The tree is stored in tabular form and built with one aggregation per level across all hosts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import lower_ascii
from tillhouse.operators.grouping import skew_join
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"
# For deeper paths, the last level of the tree treats the remainder as a single segment.
MAX_PATH_DEPTH = 6
SHARE_BANDS = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1>|\z)|<[^<>]*+>"
_NODE = ["host", "template"]
_COUNTS = ["n_labelled", "n_unwanted"]


class UrlRule(NamedTuple):
    """Rule that matches paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


class TemplateTree(NamedTuple):
    """The branches not merged into ``*`` at each level, and each template's ``purity``."""

    levels: list[DataFrame]
    templates: DataFrame


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    tree: TemplateTree,
    min_purity: float = 0.8,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is
    blocked when its template reaches ``min_purity``, so unlabelled templates are allowed. A URL
    that is null or lacks ``://`` has an empty host and path.
    """
    parsed = pages.select("page_id", *_extract_host_and_path()).withColumn(
        "shape", _normalise_path()
    )
    paths = parsed.select("host", "shape").distinct().withColumn("template", F.lit(""))
    for depth in range(1, MAX_PATH_DEPTH + 1):
        paths = _extend_templates(paths, depth, *tree.levels[depth - 1 : depth])
    scored = skew_join(paths, tree.templates.select(*_NODE, "purity"), _NODE)

    joined = skew_join(parsed, scored, ["host", "shape"]).withColumn(
        "ruling", _match_longest_rule(rules)
    )
    template_verdict = F.when(F.col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("ruling.verdict", template_verdict).alias("verdict")
    return joined.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def fit_templates(
    labelled: DataFrame,
    min_support: int = 5,
    min_z_score: float = 3.0,
    smoothing: float = 3.0,
) -> TemplateTree:
    """Fit the template tree on all rows with a ``url`` and a non-null boolean ``unwanted``.

    A branch is not merged into ``*`` if it has at least ``min_support`` labels and either has no
    siblings or differs from them by more than ``min_z_score`` standard errors. Purity is smoothed
    with a pseudocount of ``smoothing`` pages at the overall rate of unwanted pages.
    """
    counts = [
        F.count("*").alias("n_labelled"),
        F.count_if("unwanted").alias("n_unwanted"),
    ]
    parsed = labelled.filter(F.col("unwanted").isNotNull()).select(
        "unwanted", *_extract_host_and_path()
    )
    leaves = parsed.groupBy("host", _normalise_path().alias("shape")).agg(*counts)
    leaves = materialize(leaves.withColumn("template", F.lit("")), "url-shapes")
    depths = F.regexp_count("shape", F.lit("/"))
    n_labelled, n_unwanted, max_depth = (
        leaves.agg(*_sum_counts(), F.max(depths)).fillna(0).first()
    )

    levels = []
    for depth in range(1, min(max_depth, MAX_PATH_DEPTH) + 1):
        branches = _select_branches(leaves, depth, min_support, min_z_score)
        levels.append(materialize(branches, "url-branches"))
        leaves = _extend_templates(leaves, depth, levels[-1])
    prior_unwanted = smoothing * n_unwanted / max(n_labelled, 1)
    purity = (F.col("n_unwanted") + prior_unwanted) / (F.col("n_labelled") + smoothing)
    return TemplateTree(
        levels, leaves.groupBy(*_NODE).agg(*_sum_counts()).withColumn("purity", purity)
    )


def label_pages(
    pages: DataFrame, rules: Sequence[UrlRule], min_words: int = 50
) -> DataFrame:
    """Label a crawled page ``unwanted`` if a rule blocks it or it has under ``min_words`` words.

    The label is null if a page has no ``html`` and no rule blocks it.
    """
    text = F.regexp_replace("html", _MARKUP_PATTERN, " ")
    is_too_short = ~text.rlike(rf"\A\s*+(?:\S++\s*+){{{min_words}}}")
    unwanted = _match_longest_rule(rules)["verdict"].eqNullSafe(BLOCK) | is_too_short
    return pages.select("url", "html", *_extract_host_and_path()).select(
        "url", unwanted.alias("unwanted")
    )


def _extract_host_and_path() -> list[Column]:
    host = F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 2)
    return [lower_ascii(host).alias("host"), path.alias("path")]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<rule STRING, verdict STRING>")
    )


def _normalise_path() -> Column:
    return F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _path_segment(depth: int) -> Column:
    return F.get(F.split("shape", "/", MAX_PATH_DEPTH + 1), depth).alias("segment")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNTS]


def _select_branches(
    leaves: DataFrame, depth: int, min_support: int, min_z_score: float
) -> DataFrame:
    """Return the segments at ``depth`` not merged into ``*``, each with its assigned ``branch``."""
    branches = leaves.groupBy(*_NODE, _path_segment(depth)).agg(*_sum_counts()).dropna()
    with_totals = skew_join(
        branches, branches.groupBy(*_NODE).agg(*_sum_counts("all_")), _NODE
    )

    n = F.col("n_labelled")
    n_all = F.col("all_n_labelled")
    rate = F.col("n_unwanted") / n
    pooled_rate = F.col("all_n_unwanted") / n_all
    # Two-proportion z-test of a branch against all its siblings.
    variance = pooled_rate * (1 - pooled_rate) * (1 / n - 1 / n_all)
    is_significant = (rate - pooled_rate) ** 2 > min_z_score**2 * variance
    selected = with_totals.filter((n >= min_support) & (is_significant | (n == n_all)))
    selected = selected.select(
        *_NODE, "segment", F.round(rate * SHARE_BANDS).alias("band")
    )
    branch_name = F.concat(
        F.min("segment"), F.when(F.count("*") > 1, "|...").otherwise("")
    )
    branch_names = selected.groupBy(*_NODE, "band").agg(branch_name.alias("branch"))
    return skew_join(selected, branch_names, [*_NODE, "band"]).drop("band")


def _extend_templates(
    paths: DataFrame, depth: int, branches: DataFrame | None = None
) -> DataFrame:
    """Append the branch of the path segment at ``depth``, if there is one, to each ``template``."""
    with_segment = paths.select("*", _path_segment(depth))
    branch = F.lit("*")
    if branches is not None:
        with_segment = with_segment.join(branches, [*_NODE, "segment"], "left")
        branch = F.coalesce("branch", branch)
    extended_template = F.concat_ws(
        "/", "template", F.when(F.col("segment").isNotNull(), branch)
    )
    return with_segment.withColumn("template", extended_template).select(paths.columns)
