"""Pure-Python reference implementation of ingestion, using `zipfile` and `csv`, for validating Spark results."""

from __future__ import annotations

import csv
import io
import re
import unicodedata
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date, datetime

import pyarrow.parquet as pq

from tempolake.schema import HEADER_COLUMNS

WINDOW = range(2021, 2026)


def parse_fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";")) or [""]


def _parse_number(text: str | None) -> float | None:
    return (
        float(text.replace(",", "."))
        if re.fullmatch(r"[+-]?(\d+[.,]?\d*|[.,]\d+)", text or "")
        else None
    )


def _parse_date(text: str | None) -> date | None:
    iso_date = re.sub(r"^(\d\d)/(\d\d)/(\d\d)$", r"20\3-\2-\1", text or "")
    try:
        return (
            date.fromisoformat(iso_date)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", iso_date)
            else None
        )
    except ValueError:
        return None


@dataclass(frozen=True)
class ArchiveEntry:
    """A ZIP archive entry. Entry number 0 is a placeholder for a missing, corrupt or empty archive."""

    archive_id: int
    year: int
    fetched_at: datetime
    number: int
    name: str | None
    problem: str | None
    lines: list[str] = field(default_factory=list)

    @property
    def is_station_file(self) -> bool:
        return len(self.lines) >= 9 and self.name.upper().endswith(".CSV")

    @property
    def header(self) -> list[str]:
        return parse_fields(self.lines[8])

    @property
    def data_lines(self) -> list[tuple[int, str]]:
        return [
            (line_no, line)
            for line_no, line in enumerate(self.lines, 1)
            if line_no > 9 and line.strip(" \t")
        ]

    @property
    def town(self) -> str:
        matching_lines = [
            line
            for line in self.lines[:8]
            if re.search("munic[ií]pio|esta(ca|çã)o", line, re.IGNORECASE)
        ]
        raw_values = [
            (re.search(":(.*)", line) or re.search(r"([^;]*[^;\s])[;\s]*$", line))[1]
            for line in matching_lines
        ]
        values = [re.sub(r"^\s*;*\s*|\s*;*\s*$", "", value) for value in raw_values]
        return max(values, key=bool, default="NAO_EXTRAIDO")

    def value_of(self, key: str) -> str | None:
        for label, _, raw_value in (line.partition(":") for line in self.lines[:8]):
            normalized_label = (
                unicodedata.normalize("NFD", label.strip())
                .encode("ascii", "ignore")
                .decode()
                .upper()
            )
            if normalized_label.startswith(key) and (
                value := re.sub(r"^[\s;]+|[\s;]+$", "", raw_value)
            ):
                return value
        return None

    def station_fields(self) -> dict:
        return {
            "regiao": self.value_of("REGIAO"),
            "uf": self.value_of("UF"),
            "station_code": self.value_of("CODIGO"),
            **{
                name: _parse_number(self.value_of(name.upper()))
                for name in ("latitude", "longitude", "altitude")
            },
            "founded_on": _parse_date(self.value_of("DATA DE FUNDACAO")),
        }

    def bronze_rows(self, name_filter: str = "_NE_PB_") -> list[dict]:
        if not self.is_station_file or name_filter not in self.name:
            return []
        header = self.header
        municipality = self.town
        rows = []
        for line_no, line in self.data_lines:
            values = parse_fields(line)
            if len(values) <= len(header):
                values_by_header = dict(
                    reversed(list(zip(header, values, strict=False)))
                )
                rows.append(
                    {
                        "archive_id": self.archive_id,
                        "entry_no": self.number,
                        "source_line": line_no,
                    }
                    | {"source_file": self.name, "municipio": municipality}
                    | {
                        column: values_by_header.get(name) or None
                        for name, column in HEADER_COLUMNS.items()
                    }
                    | {"partition_year": self.year}
                )
        return rows


def _iter_entries(download: dict) -> Iterator[ArchiveEntry]:
    archive_metadata = (
        download["archive_id"],
        download["archive_year"],
        download["fetched_at"],
    )
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["zip_bytes"] or b""))
    except zipfile.BadZipFile:
        yield ArchiveEntry(
            *archive_metadata,
            0,
            None,
            "missing" if download["zip_bytes"] is None else "corrupt",
        )
        return
    if not archive.infolist():
        yield ArchiveEntry(*archive_metadata, 0, None, "no_entries")
    for entry_no, info in enumerate(archive.infolist(), 1):
        try:
            lines = [line.decode("latin-1") for line in archive.read(info).splitlines()]
            yield ArchiveEntry(*archive_metadata, entry_no, info.filename, None, lines)
        except (zipfile.BadZipFile, zlib.error):
            yield ArchiveEntry(*archive_metadata, entry_no, info.filename, "damaged")


def read_entries(data_dir: str) -> list[ArchiveEntry]:
    downloads = pq.read_table(f"{data_dir}/year_archives.parquet").to_pylist()
    return [entry for download in downloads for entry in _iter_entries(download)]


def build_bronze_rows(
    entries: list[ArchiveEntry],
    years: range | None = WINDOW,
    name_filter: str = "_NE_PB_",
) -> list[dict]:
    return [
        row
        for entry in entries
        if years is None or entry.year in years
        for row in entry.bronze_rows(name_filter)
    ]
