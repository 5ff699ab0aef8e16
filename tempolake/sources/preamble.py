"""Parse station metadata from the eight-line preamble of a station file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    instr,
    lower,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from tempolake.functions.numbers import DECIMAL_PATTERN
from tempolake.functions.text import WHITE_SPACE, strip, strip_latin1_accents

# Keywords that identify a town line, and the fallback town for files without one.
TOWN_KEYWORDS = ("municipio", "município", "estacao", "estação")
UNKNOWN_TOWN = "NAO_EXTRAIDO"

# Key prefix for each remaining field, in upper case and without accents.
FIELD_KEYS = {
    "regiao": "REGIAO",
    "uf": "UF",
    "station_code": "CODIGO",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "altitude": "ALTITUDE",
    "founded_on": "DATA DE FUNDACAO",
}


def _extract_after_colon(line: Column) -> Column:
    return substr(line, instr(line, ":") + 1)


def _extract_town(line: Column) -> Column:
    last_token = substring_index(strip(line, WHITE_SPACE + ";"), ";", -1)
    value = when(line.contains(":"), _extract_after_colon(line)).otherwise(last_token)
    return strip(strip(strip(value), ";"))


def town(preamble: Column | str = "preamble") -> Column:
    """Return the first non-empty town in the preamble, or '' if all its town lines have empty values."""
    town_lines = F.filter(
        preamble, lambda line: lower(line).rlike("|".join(TOWN_KEYWORDS))
    )
    first_town = get(array_remove(transform(town_lines, _extract_town), ""), 0)
    return coalesce(first_town, when(size(town_lines) > 0, "").otherwise(UNKNOWN_TOWN))


def _parse_key_value(line: Column) -> Column:
    return struct(
        upper(strip_latin1_accents(strip(substring_index(line, ":", 1)))).alias("key"),
        when(
            line.contains(":"), strip(_extract_after_colon(line), WHITE_SPACE + ";")
        ).alias("value"),
    )


def _get_first_value(prefix: str) -> Column:
    matches = F.filter(
        "pairs", lambda pair: pair["key"].startswith(prefix) & (pair["value"] != "")
    )
    return get(matches, 0)["value"]


def _parse_number_field(name: str) -> Column:
    text = col(name)
    return when(
        text.rlike(rf"^[+-]?{DECIMAL_PATTERN}\z"), translate(text, ",", ".")
    ).cast("double")


def _parse_date_field(name: str) -> Column:
    text = regexp_replace(name, r"^(\d\d)/(\d\d)/(\d\d)\z", "20$3-$2-$1")
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def with_station_fields(files: DataFrame) -> DataFrame:
    """Add `municipio` and a typed column for each field in `FIELD_KEYS`; missing or unparsable values are null."""
    return (
        files.withColumn("pairs", transform("preamble", _parse_key_value))
        .withColumns(
            {
                "municipio": town(),
                **{
                    name: _get_first_value(prefix)
                    for name, prefix in FIELD_KEYS.items()
                },
            }
        )
        .withColumns(
            {
                name: _parse_number_field(name)
                for name in ("latitude", "longitude", "altitude")
            }
        )
        .withColumn("founded_on", _parse_date_field("founded_on"))
        .drop("pairs")
    )
