"""Replacing personal data by keyed surrogates of the same kind, with built-in functions only.

An entity has one surrogate in the whole corpus, whichever way it is written, so references between and within
documents survive. No two entities share a surrogate, and no drawn surrogate is an entity of the corpus.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    sha2,
    size,
    sort_array,
    str_to_map,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tempolake.llm.pii_kinds import (
    GIVEN_NAMES,
    PII_KINDS,
    NAME_KIND,
    REGEX_KINDS,
    TITLES,
    PiiKind,
    scramble,
)
from tempolake.llm.rows import nest_columns, let, text_key, unnest_columns
from tempolake.operators.joins import with_join_hint, materialize_join_side
from tempolake.sources.scratch import IntermediateTables

GivenNames = Mapping[tuple[str, str], str]

_START = r"(?<![\p{LC}\d])"
_END = r"(?![\p{LC}\d])"
_NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{LC}{1,40}+"
_DRAWS_PER_RETRY = 8
_MAX_STALLED_PASSES = 10


def _extract_names(text: Column, given_names: GivenNames) -> Column:
    """The words of all names that follow a title or open with a listed given name, as alternatives of a pattern."""
    titles = "|".join(TITLES)
    listed = "|".join(" ".join(given_names.values()).split())
    titled = rf"(?:(?:{titles})\.? ){{1,3}}{_NAME_WORD_PATTERN}"
    opening = rf"(?=[\p{{LC}}-]{{2,40}}+\.? \p{{Lu}})(?:{titled}|(?=\p{{Lu}})(?iu:{listed})(?=[ -]{_NAME_WORD_PATTERN}))"
    people = regexp_extract_all(
        text, lit(rf"{_START}{opening}(?:[ -]{_NAME_WORD_PATTERN}){{0,3}}"), 0
    )
    words = regexp_extract_all(array_join(people, " "), lit(_NAME_WORD_PATTERN), 0)
    return array_join(array_except(words, lit(TITLES)), "|")


def _build_mention_pattern(names: Column) -> Column:
    patterned = "|".join(f"{kind.context}(?:{kind.pattern})" for kind in REGEX_KINDS)
    named = when(names != "", concat(lit(r"|(?=\p{Lu})(?iu:"), names, lit(")")))
    return concat_ws("", lit(f"{_START}(?:{patterned}"), named, lit(f"){_END}"))


def _dispatch_by_kind(
    attribute: Callable[[PiiKind], Any], use: Callable[[Any], Column]
) -> Column:
    """`use` of an attribute of each row's `kind`, with one branch for all kinds that agree in it."""
    result = lit(None)
    for value in dict.fromkeys(map(attribute, PII_KINDS)):
        names = [kind.name for kind in PII_KINDS if attribute(kind) == value]
        result = when(col("kind").isin(names), use(value)).otherwise(result)
    return result


def _extract_mentions(docs: DataFrame, given_names: GivenNames) -> DataFrame:
    """A row for each mention in each different text: `key, place, mention, kind, entity`, and `names` in the first."""
    named = docs.select(
        "text", text_key(), _extract_names(col("text"), given_names).alias("names")
    )
    found = regexp_extract_all("text", _build_mention_pattern(col("names")), 0)
    matching = (
        when(col("mention").rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in REGEX_KINDS
    )
    return (
        named.select("key", "names", posexplode(found).alias("place", "mention"))
        .withColumn("names", when(col("place") == 0, col("names")))
        .distinct()
        .withColumn("kind", coalesce(*matching, lit(NAME_KIND.name)))
        .withColumn(
            "entity",
            _dispatch_by_kind(
                lambda kind: kind.entity, lambda entity: entity(col("mention"))
            ),
        )
    )


def _hmac(key: bytes, message: Column) -> Column:
    inner, outer = (
        bytes(byte ^ pad for byte in key.ljust(64, b"\0")) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(lit(inner), message.cast("binary")), 256))
    return sha2(concat(lit(outer), digest), 256)


def _generate_surrogate_candidates(
    entities: DataFrame, key: bytes, draws: range, padding: int
) -> DataFrame:
    """A `surrogate` for each `kind, entity` and `draw`, longer than the entity by `padding` characters."""
    pattern = _dispatch_by_kind(
        lambda kind: f"^({kind.head})(.+?)((?:{kind.tail})?)$", lit
    )
    parts = [
        call_function("regexp_extract", col("entity"), pattern, lit(group)).alias(name)
        for group, name in enumerate(("head", "body", "tail"), 1)
    ]
    split = entities.select(
        "kind", "entity", *parts, explode(lit(list(draws))).alias("draw")
    )

    hexadecimal = col("kind").isin("ipv6", "secret") & col("body").rlike(
        r"^[\p{XDigit}:-]+$"
    )
    lengthened = rpad(
        "body", length("body") + padding, regexp_replace("body", r"[^\p{L}\d]", "")
    )
    seed = _hmac(key, concat_ws("\n", "kind", col("draw").cast("string"), "entity"))
    body = let(seed, lambda bound: scramble(lengthened, bound, hexadecimal))
    # Addresses of one mail domain stay in one domain, under the same top-level domain.
    domain, top_level = (
        regexp_extract("tail", r"(.*)(\..*)", group) for group in (1, 2)
    )
    new_domain = concat(
        let(_hmac(key, domain), lambda bound: scramble(domain, bound, lit(False))),
        top_level,
    )
    drawn = concat(
        "head", body, when(col("kind") == "email", new_domain).otherwise(col("tail"))
    )

    def repaired(bound: Column) -> Column:
        return _dispatch_by_kind(
            lambda kind: kind.repair, lambda repair: repair(col("entity"), bound)
        )

    return split.select(
        "kind", "entity", "draw", let(drawn, repaired).alias("surrogate")
    )


def _build_name_rotation_map(given_names: GivenNames, key: bytes) -> Column:
    """A map to each given name's successor in a keyed order of its script and gender: never itself, never shared."""
    successors = []
    for names in given_names.values():
        ring = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        successors += zip(ring, ring[1:] + ring[:1], strict=True)
    return str_to_map(lit(",".join(map(":".join, successors))))


def _assign_surrogates(
    entities: DataFrame, key: bytes, given_names: GivenNames, work: IntermediateTables
) -> DataFrame:
    """Add a `surrogate` to each `kind, entity`. Those whose draws collide draw again, from the third pass on longer."""
    successor = _build_name_rotation_map(given_names, key)
    table = entities.withColumn(
        "surrogate", when(col("kind") == NAME_KIND.name, successor[col("entity")])
    )
    waiting_counts: list[int] = []
    while not waiting_counts or waiting_counts[-1]:
        retry = len(waiting_counts)
        if (
            retry > _MAX_STALLED_PASSES
            and waiting_counts[-1] == waiting_counts[-_MAX_STALLED_PASSES]
        ):
            raise RuntimeError(
                f"No unused surrogates are left for {waiting_counts[-1]} entities"
            )
        draws = range(
            retry * _DRAWS_PER_RETRY, (retry + 1) * _DRAWS_PER_RETRY if retry else 1
        )
        proposals = work.store(
            _generate_surrogate_candidates(
                table.filter("surrogate IS NULL"), key, draws, max(retry - 1, 0)
            )
        )
        taken = table.select(
            explode(array_compact(array("entity", "surrogate"))).alias("surrogate")
        )
        won = (
            proposals.filter(successor[col("surrogate")].isNull())
            .join(taken.hint("merge"), "surrogate", "anti")
            .groupBy("surrogate")
            .agg(F.min(struct("draw", "kind", "entity")).alias("winner"))
            .groupBy("winner.kind", "winner.entity")
            .agg(min_by("surrogate", "winner.draw").alias("won"))
        )
        settled = table.join(won.hint("merge"), ["kind", "entity"], "left")
        settled = settled.select(
            "kind", "entity", coalesce("surrogate", "won").alias("surrogate")
        )
        table, waiting = work.store_and_count(settled, isnull("surrogate"))
        waiting_counts.append(waiting)
    return table


def _estimate_broadcast_weight(text: Column | str) -> Column:
    """How many narrow rows a text weighs in a broadcast."""
    return ceil(length(text) / 64)


def _fingerprint_entities(entities: DataFrame) -> str:
    return str(
        tuple(
            entities.agg(
                *(bit_xor(xxhash64(lit(seed), "entity")) for seed in range(4))
            ).first()
        )
    )


def pseudonymize_pii(
    docs: DataFrame, secret: str | None = None, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """The rows of `docs` with surrogates in their `text`, and `replacements`, the list of their `kind, surrogate`.

    Finds mail and IP addresses, phone, card, social security and bank account numbers, keys, secrets and names. Once
    a text introduces a person, by a title or a listed given name, each word of the name is replaced throughout that
    text. Surrogates keep script, case, separators, check digits and what shows gender. A listed given name becomes
    another one of its list.

    The same `secret` gives an entity the same surrogate in every run, unless it collides there. Query plans show a
    key derived from it, so guard the logs like the secret. Without one, the key is a digest of all entities found.

    Null, empty and clean texts stay as they are, and texts of any length are searched whole. Equal texts get equal
    results, whatever their other columns hold. If two entities draw one surrogate, the lesser keeps it. No rows
    give no rows, and a column `replacements` of the input is replaced.
    """
    with IntermediateTables(docs.sparkSession, "pii") as work:
        mentions = work.store(_extract_mentions(docs, given_names))
        entities, count = work.store_and_count(
            mentions.select("kind", "entity").distinct(),
            _estimate_broadcast_weight("entity"),
        )
        key = hashlib.sha256(
            (secret or _fingerprint_entities(entities)).encode()
        ).digest()
        dressed = _dispatch_by_kind(
            lambda kind: kind.dress,
            lambda dress: dress(col("mention"), col("surrogate")),
        )
        entries = collect_list(
            struct(
                "place", struct("kind", dressed.alias("surrogate")).alias("replacement")
            )
        )
        by_text = (
            mentions.join(
                with_join_hint(
                    _assign_surrogates(entities, key, given_names, work), count
                ),
                ["kind", "entity"],
            )
            .groupBy("key")
            .agg(
                F.max("names").alias("names"),
                sort_array(entries)["replacement"].alias("replacements"),
            )
        )
        bulk = (
            size("replacements")
            + _estimate_broadcast_weight(array_join("replacements.surrogate", ""))
            - 1
        )
        by_text = materialize_join_side(by_text, "surrogates", bulk)

    between = F.split("row.text", _build_mention_pattern(col("names")))
    pieces = zip_with(
        between,
        "replacements.surrogate",
        lambda before, surrogate: concat_ws("", before, surrogate),
    )
    return unnest_columns(
        nest_columns(docs, text_key()).join(by_text, "key", "left"),
        text=when(isnull("replacements"), col("row.text")).otherwise(
            array_join(pieces, "")
        ),
        replacements=coalesce("replacements", array()),
    )
