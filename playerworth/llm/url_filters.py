"""URL allowlist and blocklist matching using short hash prefixes.

Each URL is expanded into every combination of host suffix and path prefix that could match a rule. These lookup
expressions are equi-joined to the rules on the first four bytes of their SHA-256, and candidate matches are verified
against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerworth.llm.expressions import lower_ascii, url_host, url_path
from playerworth.llm.joins import join_lookup

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the best matching `rule` and the `verdict` for each row of `pages`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence; ties prefer block, then the alphabetically last
    rule. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. URLs are never truncated. Null ids and duplicate
    rows are preserved, and other columns are ignored. A rule without a host matches nothing, a rule without a path
    matches every path, and duplicate rules count once. A verdict other than allow or block raises `ValueError`.
    """
    rules = rules.select(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("path").rlike(r"\A(/|\z)"))
    host, path = F.col("host"), F.col("path")
    # Even large rule lists have few distinct lengths, and only suffixes and prefixes of those lengths can match.
    label_counts, path_lengths, invalid_count = rules.agg(
        F.collect_set(_label_count(host)),
        F.collect_set(F.length(path)),
        F.count_if(~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))),
    ).first()
    if invalid_count or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")

    rule = F.concat(host, path)
    hashed_rules = rules.groupBy(_digest(rule).alias("rule_digest")).agg(
        F.max(
            F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
        ).alias("precedence")
    )
    hashed_expressions = (
        pages.select(
            "page_id",
            "url",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
        )
        .select(
            "page_id",
            "url",
            F.explode(
                _lookup_expressions(host, path, label_counts, path_lengths)
            ).alias("expression"),
        )
        .select("page_id", "url", _digest(F.col("expression")).alias("digest"))
    )
    candidates = join_lookup(
        hashed_expressions.withColumn("prefix", F.substring("digest", 1, prefix_bytes)),
        hashed_rules.withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes)),
        "prefix",
        "inner",
        salt_by=F.col("page_id"),
    )
    best_matches = (
        candidates.filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(F.col("page_id").alias("judged_id"), F.col("url").alias("judged_url"))
        .agg(F.max("precedence").alias("winner"))
    )
    join_condition = F.col("page_id").eqNullSafe(F.col("judged_id")) & (
        F.col("url") == F.col("judged_url")
    )
    return (
        pages.select("page_id", "url")
        .join(best_matches.hint("merge"), join_condition, "left")
        .select(
            "page_id",
            "url",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _lookup_expressions(
    host: Column, path: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    def filter_at_most(values: list[int], limit: Column) -> Column:
        return F.filter(
            F.lit(sorted(values)).cast("array<int>"), lambda value: value <= limit
        )

    def expand_host_suffix(num_labels: Column) -> Column:
        suffix = F.array_join(
            F.slice(F.split(host, r"\."), -num_labels, num_labels), "."
        )
        return F.transform(
            filter_at_most(path_lengths, F.length(path)),
            lambda length: F.concat(suffix, F.left(path, length)),
        )

    return F.flatten(
        F.transform(
            filter_at_most(label_counts, _label_count(host)), expand_host_suffix
        )
    )
