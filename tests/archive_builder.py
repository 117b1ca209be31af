"""Builds small delivery archives in memory for tests.

All rows are made up for the tests; some are deliberately broken (bad bytes, unclosed
quotes, wrong headers) to exercise the checks.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from trilha.specs import RAW_TABLES


def header_line(table, sep=";") -> str:
    return sep.join(f'"{h}"' for h in table.header)


def record(values) -> str:
    return ";".join('"' + v.replace('"', '""') + '"' for v in values)


def csv_bytes(table, rows, eol="\r\n", header=None) -> bytes:
    lines = [header if header is not None else header_line(table)] + [record(r) for r in rows]
    return (eol.join(lines) + eol).encode("cp1252")


def good_rows(table, n, prefix="9"):
    width = len(table.columns)
    return [[f"{prefix}{i:018d}"] + [f"v{i}_{j}" for j in range(1, width)] for i in range(n)]


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def good_members(n=2, prefix="9", eol="\r\n") -> dict[str, bytes]:
    return {t.file_name: csv_bytes(t, good_rows(t, n, prefix), eol) for t in RAW_TABLES}


def archive_row(path: str, content: bytes, day: int = 1):
    return (path, dt.datetime(2025, 2, day, 12, 0, 0), len(content), content)


ARCHIVE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
