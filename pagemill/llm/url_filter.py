"""Classify URLs against large rule lists, evaluating only a few candidate rules per URL.

Each rule is indexed by the literal token that occurs in the fewest URLs. Joining a URL's tokens to
the index yields its candidate rules, and only their regular expressions are evaluated. Rules
are a DataFrame with the `RULE_COLUMNS` schema and come in two kinds:

- `site`: a host and a path, as in `example.com/de/`. Matches that host and its subdomains if the
  URL's path starts with the rule's path. The path is case-sensitive.
- `pattern`: case-insensitive text matched anywhere in the URL. `*` matches anything, and `^` matches a
  non-alphanumeric character or either end of the URL. A leading `||` anchors the pattern to the start of
  the host or one of its labels, and a `|` at either end anchors it to that end of the URL.

When several rules match, site rules take precedence over patterns, then longer rules, then `allow`.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from pagemill.scratch import ScratchTable, materialize

RULE_COLUMNS = "kind string, rule string, verdict string"

# Starter blocklist of patterns for gambling, adult, pharmacy, spam and advertising sites.
UNWANTED_PATTERNS = (
    "^casino^",
    "^bets^",
    "^betting^",
    "^poker^",
    "||adult^",
    "^porn^",
    "^xxx^",
    "^cheap^pills^",
    "^viagra^",
    "^spam^farm^",
    "||ads^",
    "/adserver/*",
    "/wp-login.php^",
)

# Fallback join key for rules with no complete token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""

_HOST_PREFIX_PATTERN = r"\A(?>.*?://)(?:[^/?#]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^a-z0-9]|\A|\z)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (kind, rule, verdict) tuples."""
    schema = pa.schema({name: pa.string() for name in ("kind", "rule", "verdict")})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"([\p{Punct}])", r"\\$1")


def _replace_with_literal(text: Column, pattern: str, replacement: str) -> Column:
    return regexp_replace(text, pattern, replacement.replace("\\", "\\\\"))


def _tokens(text: Column, pattern: str) -> Column:
    return array_distinct(
        array_append(
            regexp_extract_all(_ascii_lower(text), lit(pattern), 0), _WILDCARD_TOKEN
        )
    )


def _site_regex(rule: Column) -> Column:
    host, path = (
        _escape_regex(regexp_extract(rule, r"(?s)([^/]*)(.*)", group))
        for group in (1, 2)
    )
    return concat(
        lit(f"(?s){_HOST_PREFIX_PATTERN}(?i:"), host, lit(r")(?=[/?#]|\z)"), path
    )


def _pattern_regex(rule: Column) -> Column:
    start_anchor, body, end_anchor = (
        regexp_extract(rule, r"(?s)\A(\|{0,2})(.*?)(\|?)\z", group)
        for group in (1, 2, 3)
    )
    prefix_regex = when(start_anchor == "||", _HOST_PREFIX_PATTERN).when(
        start_anchor == "|", r"\A"
    )
    body_regex = _replace_with_literal(
        _replace_with_literal(_escape_regex(body), r"(?:\\\*)+", ".*"),
        r"\\\^",
        _SEPARATOR_PATTERN,
    )
    return concat_ws(
        "", lit("(?is)"), prefix_regex, body_regex, when(end_anchor == "|", r"\z")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add each rule's regex and the complete tokens a matching URL must contain.

    Tokens next to a wildcard or an unanchored end are excluded, as they may be part of a longer URL token.
    """
    rule = col("rule")
    is_site = col("kind") == "site"
    is_valid = col("kind").isin("site", "pattern") & col("verdict").isin(
        "allow", "block"
    )
    validation_error = raise_error(
        concat(lit("unknown kind or verdict of the rule "), rule)
    )
    with_wildcards = concat(when(is_site, "").otherwise("*"), rule, lit("*"))
    distinct_rules = (
        rules.select("kind", "rule", "verdict").dropna().where(rule != "").distinct()
    )
    return distinct_rules.select(
        "*",
        when(~is_valid, validation_error)
        .when(is_site, _site_regex(rule))
        .otherwise(_pattern_regex(rule))
        .alias("regex"),
        _tokens(with_wildcards, r"(?<![a-z0-9*])[a-z0-9]++(?!\*)").alias("tokens"),
    )


def _explode_url_tokens(urls: DataFrame) -> DataFrame:
    return urls.withColumn("token", explode_outer(_tokens(col("url"), "[a-z0-9]+")))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Compile each rule and index it by its least frequent token in the `url` column, preferring the longest on ties."""
    rule_tokens = ScratchTable(
        _compile_rules(rules).selectExpr(
            "* EXCEPT (tokens)", "explode(tokens) AS token"
        )
    )
    token_counts = (
        _explode_url_tokens(urls.select("url"))
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    sort_key = struct(
        col("token") == _WILDCARD_TOKEN,
        coalesce("urls", lit(0)),
        -length("token"),
        "token",
    )
    with_counts = rule_tokens.rows.join(
        token_counts.join(rule_tokens.rows, "token", "left_semi"), "token", "left"
    )
    index = materialize(
        with_counts.groupBy("kind", "rule", "verdict", "regex").agg(
            min_by("token", sort_key).alias("token")
        )
    )
    rule_tokens.drop()
    return index


def classify_urls(
    df: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    *,
    default: str = "allow",
) -> DataFrame:
    """Return `key`, url, host, path, and the best matching rule's kind, rule and verdict (`default` if none matches).

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path follows
    it, up to `?` or `#`. Both are empty if the URL is null or has no `://`, and a null URL matches no
    rule. Rows are deduplicated by key and URL. Empty rules and rules with a null field are ignored.

    The rule index is materialized, so Spark knows its size: it is broadcast if small, and otherwise
    shuffle-joined on token, with skewed partitions split.
    """
    urls = df.select(key, url).toDF("key", "url")
    join_condition = (col("token") == col("filed_under")) & regexp_like("url", "regex")
    matches = _explode_url_tokens(urls).join(
        index_rules(rules, urls).withColumnRenamed("token", "filed_under"),
        join_condition,
        "left",
    )
    precedence = (
        "kind = 'site' AS is_site, length(rule) AS length, verdict = 'allow' AS allows"
    )
    best_matches = matches.groupBy("key", "url").agg(
        expr(f"max(struct({precedence}, rule, kind, verdict)) AS best")
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return best_matches.select(
        col("key").alias(key),
        "url",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        "best.kind",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )
