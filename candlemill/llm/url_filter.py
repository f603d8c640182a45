"""Allow or block URLs using pattern rules indexed by their rarest literal token.

A token is a run of ASCII letters and digits. A URL that matches a rule contains all of the rule's literal tokens, so
each rule is indexed by the token that occurs in the fewest URLs. URLs are joined to the index on their tokens, and
regular expressions are evaluated only for the resulting candidate rules. The rules are a DataFrame of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.joins import fits_broadcast, salted_join, skew_join
from candlemill.scratch import freeze, staging

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z. Empty if absent."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its highest-priority matching ``rule``, and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. ``*`` is a wildcard in both fields, and a null or empty field matches anything.
    The longest matching rule takes priority; ties prefer blocking rules, then the first in lexicographic order. Rules
    with a null verdict are ignored.

    Unmatched URLs get a null rule and the ``default`` verdict. URLs that are null or lack ``://`` get an empty host and
    path. All rows are returned, including duplicates, and existing columns with the output names are replaced.
    """
    url = F.col("url")
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    with staging() as stage:
        distinct_urls = stage(parsed.select("host", "path").distinct())
        rule_index = stage(index_rules(rules, distinct_urls))
        rank = F.expr(
            f"struct(-length(rule) AS shortness, verdict != '{BLOCK}' AS allows, rule, verdict)"
        )
        matches = find_candidate_rules(distinct_urls, rule_index).filter(
            F.regexp_like(_concat_host_and_path(), "pattern")
        )
        best_matches = freeze(
            matches.groupBy("host", "path").agg(F.min(rank).alias("best"))
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    other_columns = [
        name
        for name in pages.columns
        if name.lower() not in ("host", "path", "rule", "verdict")
    ]
    joined = skew_join(parsed, best_matches, ["host", "path"])
    return joined.select(
        *[F.col("page")[name].alias(name) for name in other_columns],
        "host",
        "path",
        "best.rule",
        verdict,
    )


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``pattern`` and the literal ``token`` rarest in ``urls``.

    Rules without a literal token are indexed by the empty token, which every URL has.
    """
    host, path = F.col("host"), F.col("path")
    normalized = rules.filter("verdict IS NOT NULL").select(
        _ascii_lower(F.expr("coalesce(nullif(host, ''), '*')")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    pattern = F.concat(
        F.lit(r"^(?:[^?]*\.)?"),
        _wildcard_to_regex(host),
        F.lit(r"\?"),
        _wildcard_to_regex(path),
    )
    # Skip tokens next to a wildcard or at the end of the path prefix: they may match only part of a URL token.
    literal_token = _explode_tokens(
        F.concat(_concat_host_and_path(), F.lit("*")),
        "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])",
    )
    rule_tokens = normalized.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        literal_token,
    )
    token_counts = (
        urls.select(_explode_tokens(_concat_host_and_path())).groupBy("token").count()
    )
    token_rank = F.expr("struct(coalesce(count, 0), -length(token), token)")
    with_counts = skew_join(rule_tokens, token_counts, ["token"])
    return with_counts.groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", token_rank).alias("token")
    )


def find_candidate_rules(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each ``host`` and ``path`` to the rules indexed by any of its tokens."""
    url_tokens = urls.select("host", "path", _explode_tokens(_concat_host_and_path()))
    if fits_broadcast(rule_index):
        return url_tokens.join(F.broadcast(rule_index), "token")
    return salted_join(url_tokens, rule_index, ["token"], spread_by=["host", "path"])


def _concat_host_and_path() -> Column:
    """Concatenate host and path with a ``?`` separator, which neither can contain."""
    return F.concat("host", F.lit("?"), "path")


def _explode_tokens(text: Column, token_pattern: str = "[A-Za-z0-9]+") -> Column:
    return F.explode(
        F.array_union(
            F.regexp_extract_all(text, F.lit(token_pattern), 0), F.array(F.lit(""))
        )
    ).alias("token")


def _wildcard_to_regex(text: Column) -> Column:
    """Convert a wildcard pattern, in which only ``*`` is special, to a regular expression."""
    escaped = F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", "[^?]*")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
