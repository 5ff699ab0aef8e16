"""Detection patterns, normalization and surrogate generation rules for each kind of PII."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tempolake.llm.rows import let

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Anna Barbara Beatriz Camille Carmen Claudia Elizabeth Emily Emma Helena Isabel Jane Jennifer "
    "Julia Laura Linda Maria Mary Patricia Sarah Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Antonio Carlos Daniel David Francisco Hans Jacques James John José Juan Klaus Luis Manuel "
    "Michael Paul Pedro Peter Pierre Richard Robert Thomas William",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics that precede a name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra г-жа г-н κυρία κύριος".split()
# Name suffixes that indicate gender.
GENDER_ENDINGS = (
    "ska ski ová a o ова ева ина ская вна ов ев ин ский вич а я ος ης ας ου α η".split()
)

# (character class, replacement alphabet) pairs. Each letter or digit uses the first class it matches.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-åè-ïò-öù-ü]", "áéíóúäöü"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArmenian}", "աբգդեզիլկմնոստ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|\d)"
_KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _match_character_case(model: Column, character: Column) -> Column:
    return when(model.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def scramble(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same alphabet and case, keeping other characters."""

    def replace_character(character: Column, pos: Column) -> Column:
        def sample_character(letters: Column) -> Column:
            index = pmod(xxhash64(seed, pos), length(letters)).cast("int")
            return _match_character_case(character, substr(letters, index + 1, lit(1)))

        alphabet = when(character.rlike("[a-fA-F]") & is_hex, "abcdef")
        for char_class, letters in _ALPHABETS:
            alphabet = alphabet.when(character.rlike(f"(?iu){char_class}"), letters)
        return coalesce(let(alphabet, sample_character), character)

    return array_join(transform(_split_characters(text), replace_character), "")


def _match_mention_case(mention: Column, surrogate: Column) -> Column:
    case_matched = array_join(
        zip_with(
            _split_characters(mention),
            _split_characters(surrogate),
            _match_character_case,
        ),
        "",
    )
    return when(mention.rlike(r"\p{Ll}"), case_matched).otherwise(upper(surrogate))


def _normalize_number(mention: Column) -> Column:
    """Strip the country calling code and separators from a number."""
    return regexp_replace(mention, rf"{_COUNTRY_CODE}|\W", "")


def _match_mention_format(mention: Column, surrogate: Column) -> Column:
    separators = split(regexp_replace(mention, _COUNTRY_CODE, ""), r"\w")
    interleaved = zip_with(
        separators,
        _split_characters(surrogate),
        lambda separator, digit: concat_ws("", separator, digit),
    )
    return concat(
        regexp_extract(mention, _COUNTRY_CODE, 0), array_join(interleaved, "")
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(_split_characters(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def _with_luhn_digit(entity: Column, drawn: Column) -> Column:
    """Set the check digit so that the surrogate passes the Luhn check if and only if the original does."""
    payload = left(drawn, length(drawn) - 1)
    check_digit = pmod(
        _luhn_remainder(entity) - _luhn_remainder(concat(payload, lit("0"))), 10
    )
    return concat(payload, check_digit.cast("string"))


def _with_iban_digits(entity: Column, drawn: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    country = substring(entity, 1, 2)
    account = substr(drawn, lit(5))
    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _with_valid_octets(entity: Column, drawn: Column) -> Column:
    """Generate valid IPv4 octets with the same digit counts, or any value in 0-255 if the candidate was padded."""

    def generate_octet(digits: Column, pos: Column) -> Column:
        octet_hash = xxhash64(drawn, pos)
        width = when(length(drawn) == length(entity), length(digits))
        value = when(width == 1, pmod(octet_hash, 10)).when(
            width == 2, 10 + pmod(octet_hash, 90)
        )
        return (
            value.when(width == 3, 100 + pmod(octet_hash, 156))
            .otherwise(pmod(octet_hash, 256))
            .cast("string")
        )

    return array_join(transform(split(drawn, r"\."), generate_octet), ".")


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, detected by `pattern` wherever the `context` lookarounds match.

    `entity` normalizes a mention to its canonical form. The surrogate is a scrambled copy of that form that preserves
    the prefix matched by `head` and the suffix matched by `tail`. `repair` makes the surrogate valid, and `dress`
    formats it to match the original mention.
    """

    name: str
    pattern: str
    context: str = ""
    head: str = ""
    tail: str = ""
    entity: Callable[[Column], Column] = lambda mention: mention
    repair: Callable[[Column, Column], Column] = lambda entity, drawn: drawn
    dress: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


_TEXT_KIND_OPTIONS = {"entity": lower, "dress": _match_mention_case}
_NUMERIC_KIND_OPTIONS = {"entity": _normalize_number, "dress": _match_mention_format}

# Ordered by precedence: the first kind that matches at a position is used.
REGEX_KINDS = (
    PiiKind(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,127}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        tail="@.*",
        **_TEXT_KIND_OPTIONS,
    ),
    PiiKind(
        "ipv4",
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        repair=_with_valid_octets,
    ),
    PiiKind(
        "ipv6",
        rf"(?={_HEXTET}:)(?=\w{{0,3}}\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
        **_TEXT_KIND_OPTIONS,
    ),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}", head=r"\d", **_NUMERIC_KIND_OPTIONS),
    PiiKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ -]?\d){6,11}(?!\.\d)",
        head="0?",
        **_NUMERIC_KIND_OPTIONS,
    ),
    PiiKind(
        "card",
        r"(?=\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        head=r"\d",
        repair=_with_luhn_digit,
        **_NUMERIC_KIND_OPTIONS,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        head="....",
        repair=_with_iban_digits,
        **_NUMERIC_KIND_OPTIONS,
    ),
    PiiKind("access_key", rf"{_KEY_PREFIX}[\w-]{{16,255}}", head=_KEY_PREFIX),
    PiiKind(
        "secret",
        r"(?=[\w+/-]{0,255}?\d)[\w+/-]{8,4096}",
        context=r"""(?=[\w+/-]{8})(?<=[:=] ?["']?)(?<=(?i:token|secret|password|key)["']? ?[:=] ?["']?)""",
    ),
)
# Names have no static pattern. It is built per text from the words of the person names detected there.
NAME_KIND = PiiKind(
    "name", "", tail=f"(?<=...)(?:{'|'.join(GENDER_ENDINGS)})", **_TEXT_KIND_OPTIONS
)
PII_KINDS = (*REGEX_KINDS, NAME_KIND)
