"""Pure-Python reference parsers for the export and archive formats, for checks that SQL can't express."""

import io
import math
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from tests.build import read_rows

KIND_BY_TYPE = {
    **dict.fromkeys(("string", "varchar", "text"), "string"),
    **dict.fromkeys(("integer", "int"), "int"),
    **dict.fromkeys(("float", "double"), "double"),
    **dict.fromkeys(("numeric", "decimal"), "decimal"),
    **{name: name for name in ("bigint", "boolean", "date", "timestamp")},
}


def parse(text: str, kind: str):
    """Parse ``text`` as the given type, raising ValueError if it is invalid."""
    if kind == "string":
        return text
    text = text.strip(" ")
    if kind in ("int", "bigint") and re.fullmatch(r"[+-]?[0-9]+", text):
        bound = 2**31 if kind == "int" else 2**63
        if -bound <= int(text) < bound:
            return int(text)
    if kind in ("double", "decimal") and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        if kind == "double" and math.isfinite(float(text)):
            return float(text)
        if kind == "decimal" and abs(Decimal(text)) < 10**20:
            return Decimal(text)
    if kind == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if kind == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if kind == "timestamp" and re.fullmatch(r"[0-9-]{10} [0-9:]{8}", text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise ValueError(text)


def decode_lines(data: bytes) -> list[str]:
    lines = re.split(r"\r\n|\r|\n", data.decode())
    return lines if lines[-1] else lines[:-1]


@dataclass
class ExportFile:
    """A parsed export file. ``names`` and ``kinds`` are None if the header is invalid."""

    names: list[str] | None
    kinds: list[str] | None
    body: list[str]

    @classmethod
    def of(cls, lines: dict[int, str]) -> "ExportFile":
        body = [lines[line_no] for line_no in sorted(lines) if line_no > 5]
        if all(line_no in lines for line_no in range(1, 6)):
            names, types = (
                [f.strip(" ").lower() for f in lines[line_no].split(",")]
                for line_no in (2, 3)
            )
            if len(set(names) - {""}) == len(names) == len(types) and set(types) <= set(
                KIND_BY_TYPE
            ):
                return cls(names, [KIND_BY_TYPE[name] for name in types], body)
        return cls(None, None, body)

    def well_formed(
        self, replacement: str = "", chars_to_replace: str = "\\"
    ) -> list[list[str | None]]:
        split_rows = [
            line.translate(
                dict.fromkeys(map(ord, chars_to_replace), replacement)
            ).split(",")
            for line in self.body
        ]
        well_formed_rows = [
            fields
            for fields in split_rows
            if self.names and len(fields) == len(self.names)
        ]
        return [
            [None if field == "None" else field for field in fields]
            for fields in well_formed_rows
        ]

    def load_into(
        self, target: "ExportFile", replacement: str = "", chars_to_replace: str = "\\"
    ) -> list[dict]:
        rows = []
        for fields in self.well_formed(replacement, chars_to_replace):
            padding = [
                "" if kind == "string" else None for kind in target.kinds[len(fields) :]
            ]
            try:
                fields_with_kinds = zip(fields + padding, target.kinds, strict=True)
                values = [
                    None if field is None else parse(field, kind)
                    for field, kind in fields_with_kinds
                ]
            except ValueError:
                continue
            rows.append(dict(zip(target.names, values)))
        return rows


def read_export_files(data_dir: str) -> list[tuple[dict, ExportFile]]:
    lines_by_file = {}
    for row in read_rows(data_dir, "export_lines"):
        lines_by_file.setdefault(row["file_id"], {})[row["line_no"]] = row["line"]
    return [
        (file, ExportFile.of(lines_by_file.get(file["file_id"], {})))
        for file in read_rows(data_dir, "export_files")
    ]


def read_archive_members(content: bytes) -> dict[str, bytes] | None:
    """Return the archive's files sorted by name, or None if it is unreadable or has duplicate names."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
            entries = {
                entry.filename: zip_file.read(entry) for entry in zip_file.infolist()
            }
            if len(entries) < len(zip_file.infolist()):
                return None
    except Exception:
        return None
    return {name: entries[name] for name in sorted(entries) if not name.endswith("/")}


def parse_member_file(data: bytes) -> ExportFile:
    return ExportFile.of(dict(enumerate(decode_lines(data), 1)))
