"""URL filtering with allowlists and blocklists of any size.

Every rule compiles to a regular expression, but each URL is tested against only a few of them. A rule is indexed by
one *token*, an alphanumeric run that every matching URL must contain as a whole token. The rule's least frequent
token among the URLs is used. Joining a URL's tokens to this inverted index yields the only rules that could match it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero
from lapcast.llm.frames import (
    with_passthrough_columns,
    materialize,
    restore_passthrough_columns,
)
from lapcast.llm.text import ascii_lower, null_to_empty
from lapcast.operators.skew import prepare_join_side, join_lookup

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path, and the trailing query and fragment.
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
# Added to every URL's tokens. Rules that contain no whole token are indexed under it.
_MATCH_ALL_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from a table with ``action``, ``host`` and ``path`` columns.

    A rule matches its host and all subdomains if its path is an exact, case-sensitive prefix of the URL's path. The
    longest matching rule takes precedence, with ties resolved in favour of blocking. Site rules override all patterns.
    """
    host = ascii_lower("host")
    path = null_to_empty("path")
    regex = F.concat(
        F.lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    literal = F.concat(F.lit("."), host, F.lit("/"), ascii_lower(path))
    name = F.concat(host, path)
    return _build_rules(
        sites.filter(~path.rlike("[?#]")),
        name,
        regex,
        literal,
        is_site=True,
        strength=F.length(name),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile pattern rules from a table with ``action`` and ``pattern`` columns.

    A pattern may match anywhere after the scheme and is ASCII case-insensitive. ``*`` matches any text, and ``^``
    matches one non-alphanumeric character or the start or end of the string. Allow patterns are exceptions and
    override block patterns.
    """
    pattern = ascii_lower("pattern")
    with_wildcards = F.replace(
        _escape_regex(pattern, but="*^"), F.lit("*"), F.lit(".*")
    )
    regex = F.concat(
        F.lit("(?is)"),
        F.replace(with_wildcards, F.lit("^"), F.lit(r"(?:[^a-z0-9]|\A|\z)")),
    )
    is_exception = (F.col("action") == ALLOW).cast("int")
    return _build_rules(
        patterns, F.col("pattern"), regex, pattern, is_site=False, strength=is_exception
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Evaluate each row's ``url`` against a union of ``compile_site_rules`` and ``compile_pattern_rules`` results.

    All input columns are preserved. Adds ``host``, ``path``, the applied site ``rule`` or ``pattern``, and
    ``verdict``, which is ``default`` if no rule matches. The host extends from the first ``://`` to the next ``/``,
    ``?`` or ``#`` and is ASCII-lowercased; the path extends from there to ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. Each distinct URL is evaluated once and in full, regardless of its length or frequency, and
    no other column is read. Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    host, path, rest = (
        F.regexp_extract(null_to_empty("url"), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed = with_passthrough_columns(
        pages, ascii_lower(host).alias("host"), path.alias("path"), rest.alias("rest")
    )
    parsed = parsed.withColumn("address", F.concat("host", "path", "rest"))

    matches = find_candidate_rules(parsed.select("address"), rules).filter(
        F.regexp_instr("address", F.col("regex")) > 0
    )
    priority = F.struct(
        "is_site",
        "strength",
        (F.col("action") == BLOCK).alias("blocks"),
        "name",
        "action",
    )
    with_best_rule = join_lookup(
        parsed,
        matches.groupBy("address").agg(F.max(priority).alias("best")),
        ["address"],
    )
    output_cols = {
        "rule": F.when(F.col("best.is_site"), F.col("best.name")),
        "pattern": F.when(~F.col("best.is_site"), F.col("best.name")),
        "verdict": F.coalesce("best.action", F.lit(default)),
    }
    return restore_passthrough_columns(
        with_best_rule.withColumns(output_cols), "host", "path", *output_cols
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct ``address`` (a URL without its scheme) to the rules indexed under any of its tokens."""
    tokens = F.array_union(
        F.split(ascii_lower("address"), "[^a-z0-9]+"), F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    url_tokens = materialize(addresses.distinct()).withColumn(
        "token", F.explode(tokens)
    )

    rule_tokens = rules.select(
        F.struct("*").alias("rule"), F.explode_outer("tokens").alias("token")
    )
    with_counts = join_lookup(
        rule_tokens.fillna({"token": _MATCH_ALL_TOKEN}),
        url_tokens.groupBy("token").count(),
        ["token"],
    )
    rarest_token = F.min_by(
        "token", F.struct(null_to_zero("count"), -F.length("token"), "token")
    ).alias("token")
    rule_index = (
        with_counts.groupBy("rule")
        .agg(rarest_token)
        .select("token", "rule.*")
        .drop("tokens")
    )
    return url_tokens.join(prepare_join_side(rule_index), "token")


def _escape_regex(text: Column, but: str = "") -> Column:
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{but}]]", r"\\$0")


def _build_rules(
    df: DataFrame,
    name: Column,
    regex: Column,
    literal: Column,
    is_site: bool,
    strength: Column,
) -> DataFrame:
    """Build rules, dropping any with nulls. Skip possibly partial tokens at the ends of ``literal`` or beside ``*``."""
    whole_tokens = F.regexp_extract_all(
        literal, F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
    columns = {
        "name": name,
        "regex": regex,
        "tokens": whole_tokens,
        "is_site": F.lit(is_site),
        "strength": strength,
    }
    return df.select(
        "action", *(column.alias(col_name) for col_name, column in columns.items())
    ).dropna()
