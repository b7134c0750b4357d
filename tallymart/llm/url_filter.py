"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Each URL is expanded into lookup expressions: every host suffix combined with every directory prefix of its path. These
are equi-joined to the rules in two stages. The first joins on the leading four bytes of the SHA-256, a list that stays
small even for millions of rules. The second joins the few remaining candidates on the full digest.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.runtime import pack_input_columns, unpack_input_columns, workspace

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_HEX_DIGITS = 8


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path). Read long lists from files instead."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from each page's `url`, the best matching `rule`, and the `verdict`.

    `rules` has the columns verdict, host and path. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to block, then to the last rule in code point order.
    Unmatched URLs get the `default` verdict. Host matching ignores ASCII case; path matching is case-sensitive.

    A null URL or one without '://' gets an empty host and path and matches no rule. A rule with a null path matches
    every path; rules without a host or an allow/block verdict are ignored. URLs are never truncated, but expansion
    stops at the depth of the deepest rule. Each input row produces one output row, including duplicates, and empty
    input produces an empty result. Existing columns with the same names as the output columns are overwritten.
    """
    rules = _index_rules_by_digest(rules)
    max_labels, max_depth = rules.agg(
        F.max(_count_char(F.col("host"), ".") + 1),
        F.max(_count_char(F.col("rule_path"), "/")),
    ).first()

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        pack_input_columns(), _ascii_lower(host).alias("host"), path.alias("path")
    )

    expressions = parsed.select(
        "host",
        "path",
        F.explode(_build_lookup_expressions(max_labels or 1, max_depth or 0)).alias(
            "expression"
        ),
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    with workspace(pages.sparkSession, "url-rules") as work:
        candidates = _with_digest(expressions).join(
            work.save(rules.select("prefix").distinct()), "prefix"
        )
        digest_matches = candidates.join(
            rules.select("digest", "rule_path", "rule", "verdict"), "digest"
        )
        path_matches = digest_matches.where(F.startswith("path", "rule_path"))
        best_matches = work.keep(
            path_matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
        )

    # Force a sort-merge join: the matches scale with the pages and compress so well that their file size could
    # trigger an oversized broadcast.
    evaluated = parsed.join(
        best_matches.hint("merge"), ["host", "path"], "left"
    ).withColumns(
        {
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", F.lit(default)),
        }
    )
    return unpack_input_columns(evaluated, ("host", "path", "rule", "verdict"))


def _index_rules_by_digest(rules: DataFrame) -> DataFrame:
    """Key valid rules by the digest of their host and directory. The rest of the path is checked after the join."""
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    directory = F.regexp_extract(path, r"(?s)^/(.*/)?", 0)
    columns = {
        "host": host,
        "rule_path": path,
        "rule": F.concat(host, path),
        "expression": F.concat(host, directory),
    }
    return _with_digest(
        valid_rules.select(
            "verdict", *(column.alias(name) for name, column in columns.items())
        )
    )


def _build_lookup_expressions(max_labels: int, max_depth: int) -> Column:
    """Build an array of all host suffix and directory prefix combinations.

    For example, a.org and /x/y produce org, org/, org/x/, a.org, a.org/ and a.org/x/.
    """
    label_counts = F.sequence(
        F.lit(1), F.least(_count_char(F.col("host"), ".") + 1, F.lit(max_labels))
    )
    depths = F.sequence(
        F.lit(0), F.least(_count_char(F.col("path"), "/"), F.lit(max_depth))
    )

    def build_expression(n_labels: Column, depth: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        )
        path_prefix = F.call_function(
            "substring_index", F.col("path"), F.lit("/"), depth
        )
        return F.when(depth == 0, host_suffix).otherwise(
            F.concat(host_suffix, path_prefix, F.lit("/"))
        )

    return F.flatten(
        F.transform(
            label_counts,
            lambda n: F.transform(depths, lambda depth: build_expression(n, depth)),
        )
    )


def _with_digest(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("digest", F.sha2("expression", 256))
    prefix = F.conv(F.substring("digest", 1, PREFIX_HEX_DIGITS), 16, 10).cast("long")
    return hashed.withColumns({"prefix": prefix, "digest": F.unhex("digest")}).drop(
        "expression"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _count_char(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))
