"""URL filtering with allow and block rules on host and path, without joins or Python on executors.

Each URL is expanded into a few candidate rule keys, which a Bloom filter cascade tests for exact membership.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from tempolake.llm.bloom_cascade import build_cascade
from tempolake.llm.rows import nest_columns, let, unnest_columns
from tempolake.sources.scratch import IterationCheckpoint, IntermediateTables

# Hostname keywords that indicate gambling, adult, pill, advertising and spam sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# A rule's shape is its kind, host label count and path length. All distinct shapes are embedded in the query plan.
MAX_RULE_SHAPES = 100_000


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _label_count(host: Column) -> Column:
    return size(split(host, r"\."))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from after the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """The table `host, path, verdict` for pairs such as `("block", "example.org/es/")`."""
    rows = [[*rule.partition("/"), verdict] for verdict, rule in rules]
    parts = spark.range(0, 1, 1, 1).select(
        explode(lit(rows).cast("array<array<string>>")).alias("part")
    )
    return parts.selectExpr(
        "part[0] AS host", "concat(part[1], part[2]) AS path", "part[3] AS verdict"
    )


def find_abusive_domains(
    pages: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return a `host` blocklist of the pages' domains whose first label has a keyword as a hyphen-delimited token."""
    pattern = rf"(?:^|\.)((?:[^.]*-)?(?:{'|'.join(keywords)})(?:-[^.]*)?\..+)"
    domain = regexp_extract(url_host(col("url")), pattern, 1)
    return pages.select(domain.alias("host")).filter("host <> ''").distinct()


def _rule_key(host: Column, path: Column, kind: Column) -> Column:
    """Build the struct key for a rule or blocklist entry, with fields ordered so that keys sort by precedence."""
    return struct(
        (kind != "listed").alias("is_rule"),
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        kind.alias("kind"),
        concat(host, path).alias("rule"),
    )


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    entries = rules.filter("verdict IN ('allow', 'block')").selectExpr(
        "host", "coalesce(path, '') AS path", "verdict"
    )
    if blocklist is not None:
        entries = entries.union(blocklist.selectExpr("host", "''", "'listed'"))
    host = _ascii_lower(col("host"))
    path = col("path")
    kind = col("verdict")
    shape = struct(
        _label_count(host).alias("labels"),
        length(path).alias("path_length"),
        kind.alias("kind"),
    )
    return (
        entries.filter("host <> ''")
        .select(_rule_key(host, path, kind).alias("key"), shape.alias("shape"))
        .distinct()
    )


def _candidate_rule_keys(entries: DataFrame) -> Column:
    """Return the candidate rule keys for a row's `host` and `path`, one per applicable rule shape."""
    shapes = [
        row[0]
        for row in entries.select(to_json("shape")).distinct().take(MAX_RULE_SHAPES + 1)
    ]
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have more than {MAX_RULE_SHAPES} combinations of host depth and path length"
        )
    shapes_col = from_json(
        lit(f"[{','.join(shapes)}]"),
        "array<struct<labels: int, path_length: int, kind: string>>",
    )

    def build_keys(url: Column) -> Column:
        applicable = F.filter(
            shapes_col,
            lambda shape: (shape.labels <= url.labels)
            & (shape.path_length <= url.path_length),
        )
        return transform(
            applicable,
            lambda shape: _rule_key(
                call_function("substring_index", url.host, lit("."), -shape.labels),
                left(url.path, shape.path_length),
                shape.kind,
            ),
        )

    sizes = _label_count(col("host")).alias("labels"), length("path").alias(
        "path_length"
    )
    return let(struct("host", "path", *sizes), build_keys)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    keys_per_cascade: int = 4_000_000,
) -> DataFrame:
    """Add `host, path, rule, verdict` columns for each page's `url`, replacing any columns with those names.

    A `host, path, verdict` rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule wins, with ties broken by the longer host, then by `block`. If no rule matches, `rule` is null and the URL is
    blocked only if it belongs to a `blocklist` domain. A cascade of `keys_per_cascade` entries takes about 15 MB;
    larger lists are hash-partitioned across several cascades, and the rows are checkpointed between them.

    A null URL or one without `://` has an empty host and path and is allowed. Long URLs and duplicate rows get no
    special treatment. Entries without a host or a known verdict are ignored, a null path is treated as empty, and
    empty lists allow everything. `pages` is scanned more than once and must return the same URLs each time.
    """
    rows = nest_columns(
        pages, url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    rows = rows.withColumn("best", lit(None))
    checkpoint = IterationCheckpoint("judged-urls")
    with IntermediateTables(pages.sparkSession, "url-rules") as scratch:
        entries, count = scratch.store_and_count(_build_rule_entries(rules, blocklist))
        candidate_keys = _candidate_rule_keys(entries)
        num_cascades = count // keys_per_cascade + 1
        for cascade_idx in range(num_cascades):
            if cascade_idx:
                rows, _ = checkpoint.advance(rows)
            cascade_entries = entries.filter(
                pmod(F.hash("key"), num_cascades) == cascade_idx
            )
            cascade = build_cascade(
                cascade_entries, rows.select(explode(candidate_keys).alias("key"))
            )
            rows = rows.withColumn(
                "best",
                greatest("best", array_max(F.filter(candidate_keys, cascade.contains))),
            )
    return unnest_columns(
        rows,
        host=col("host"),
        path=col("path"),
        rule=when(col("best.is_rule"), col("best.rule")),
        verdict=when(col("best.kind") != "allow", "block").otherwise("allow"),
    )
