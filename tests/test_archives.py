"""Archive checks, verdicts and record scanning on hand-built archives."""

from __future__ import annotations

import pytest

from archive_builder import ARCHIVE_SCHEMA, archive_row, csv_bytes, good_members, good_rows, header_line, make_zip
from trilha.plans import ingest
from trilha.sources.archives import resolve_member
from trilha.specs import RAW_BY_NAME, RAW_VIAGEM

VIAGEM = RAW_BY_NAME["raw_viagem"]
TRECHO = RAW_BY_NAME["raw_trecho"]


@pytest.mark.parametrize(
    "name, resolved",
    [
        ("x.csv", "x.csv"),
        ("a/../x.csv", "x.csv"),
        ("./x.csv", "x.csv"),
        ("../x.csv", None),
        ("/x.csv", None),
        ("a/../../x.csv", None),
        ("dados/x.csv", "dados/x.csv"),
    ],
)
def test_resolve_member(name, resolved):
    assert resolve_member(name) == resolved


BAD_OFFSET = len(header_line(VIAGEM).encode("cp1252")) + 3


def _with_bad_byte() -> bytes:
    data = csv_bytes(VIAGEM, good_rows(VIAGEM, 1))
    return data[:BAD_OFFSET] + b"\x81" + data[BAD_OFFSET:]


def _cases():
    trip_tricky = [
        ["0000000000000000001", "1/25", "", "NA", "NULL", "  padded  ", 'aspas "x"', "semi;colon", "line1\r\nline2"]
        + ["x"] * (len(RAW_VIAGEM) - 9)
    ]
    members_tricky = good_members()
    members_tricky["2025_Viagem.csv"] = csv_bytes(VIAGEM, trip_tricky)
    cases = {
        "ok_tricky": members_tricky,
        "ok_lf": good_members(eol="\n"),
        "ok_extra": {**good_members(), "LEIAME.txt": b"leia-me", "dados/../2025_Viagem.csv": csv_bytes(VIAGEM, good_rows(VIAGEM, 3))},
        "unsafe": {**good_members(), "../2025_Viagem.csv": b"x"},
        "missing": {k: v for k, v in good_members().items() if k != "2025_Passagem.csv"},
        "empty": {**good_members(), "2025_Trecho.csv": b""},
        "subfolder": {**{k: v for k, v in good_members().items() if k != "2025_Viagem.csv"}, "dados/2025_Viagem.csv": csv_bytes(VIAGEM, good_rows(VIAGEM, 1))},
        "bad_byte": {**good_members(), "2025_Viagem.csv": _with_bad_byte()},
        "long_row": {**good_members(), "2025_Pagamento.csv": csv_bytes(RAW_BY_NAME["raw_pagamento"], [good_rows(RAW_BY_NAME["raw_pagamento"], 1)[0] + ["extra"]])},
        "short_row": {**good_members(), "2025_Trecho.csv": csv_bytes(TRECHO, [good_rows(TRECHO, 1)[0][:-1]])},
        "unclosed": {**good_members(), "2025_Passagem.csv": csv_bytes(RAW_BY_NAME["raw_passagem"], good_rows(RAW_BY_NAME["raw_passagem"], 1)) + b'"never closed;x'},
        "leg_header_no_space": {**good_members(), "2025_Trecho.csv": csv_bytes(TRECHO, good_rows(TRECHO, 1), header=header_line(TRECHO).replace("viagem \"", "viagem\""))},
        "upper_header": {**good_members(), "2025_Viagem.csv": csv_bytes(VIAGEM, good_rows(VIAGEM, 1), header=header_line(VIAGEM).replace("Situação", "SITUAÇÃO"))},
        "header_only": {**good_members(), "2025_Viagem.csv": (header_line(VIAGEM) + "\r\n").encode("cp1252")},
    }
    return cases


@pytest.fixture(scope="module")
def archives(spark):
    rows = [archive_row(f"file:/landing/{name}.zip", make_zip(m)) for name, m in _cases().items()]
    good = make_zip(good_members())
    rows.append(archive_row("file:/landing/bare_csv.zip", csv_bytes(VIAGEM, good_rows(VIAGEM, 1))))
    rows.append(archive_row("file:/landing/truncated.zip", good[: len(good) // 2]))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_verdicts(archives):
    got = {r.path.split("/")[-1][:-4]: (r.status, list(r.reasons)) for r in ingest.archive_verdicts(archives).collect()}
    assert got == {
        "ok_tricky": ("accepted", []),
        "ok_lf": ("accepted", []),
        "ok_extra": ("accepted", []),
        "unsafe": ("rejected", ["unsafe_path"]),
        "missing": ("rejected", ["missing:2025_Passagem.csv"]),
        "empty": ("rejected", ["empty:2025_Trecho.csv"]),
        "subfolder": ("rejected", ["missing:2025_Viagem.csv"]),
        "bad_byte": ("rejected", ["bad_encoding:2025_Viagem.csv"]),
        "long_row": ("rejected", ["malformed:2025_Pagamento.csv"]),
        "short_row": ("rejected", ["malformed:2025_Trecho.csv"]),
        "unclosed": ("rejected", ["malformed:2025_Passagem.csv", "unclosed_quote:2025_Passagem.csv"]),
        "leg_header_no_space": ("rejected", ["bad_header:2025_Trecho.csv"]),
        "upper_header": ("rejected", ["bad_header:2025_Viagem.csv"]),
        "header_only": ("rejected", ["header_only:2025_Viagem.csv"]),
        "bare_csv": ("rejected", ["bad_archive"]),
        "truncated": ("rejected", ["bad_archive"]),
    }


def test_paths_and_manifest(archives):
    paths = {r.path.split("/")[-1][:-4]: (r.members, r.unsafe_members, r.unsafe) for r in ingest.check_archive_paths_of(
        ingest.archive_members(archives)).collect()}
    assert paths["unsafe"] == (5, 1, True)
    assert paths["ok_extra"] == (6, 0, False)
    assert paths["truncated"] == (None, None, None)
    manifest = {(r.path.split("/")[-1][:-4], r.file_name): (r.status, r.size) for r in ingest.manifest_of(
        ingest.archive_members(archives)).collect()}
    assert manifest[("empty", "2025_Trecho.csv")] == ("empty", 0)
    assert manifest[("missing", "2025_Passagem.csv")] == ("missing", None)
    assert manifest[("subfolder", "2025_Viagem.csv")] == ("missing", None)
    # the later member resolving to the same root name is the one extraction keeps
    assert manifest[("ok_extra", "2025_Viagem.csv")][1] == len(csv_bytes(VIAGEM, good_rows(VIAGEM, 3)))
    assert not any(k[0] in ("bare_csv", "truncated") for k in manifest)


def test_decode_check_offsets(archives):
    rows = {(r.path.split("/")[-1][:-4], r.file_name): r for r in ingest.decode_check_of(ingest.archive_members(archives)).collect()}
    bad = rows[("bad_byte", "2025_Viagem.csv")]
    assert (bad.bad_bytes, bad.decodes) == (1, False)
    assert bad.first_bad_offset == BAD_OFFSET
    assert rows[("ok_lf", "2025_Viagem.csv")].first_bad_offset is None


def test_records_are_kept_exactly(archives):
    trips = ingest.raw_rows_of(ingest.valid_records(archives), "2025_Viagem.csv").collect()
    tricky = [r for r in trips if r.path.endswith("ok_tricky.zip")]
    assert len(tricky) == 1
    r = tricky[0]
    assert r.numero_proposta_pcdp == "1/25"
    assert (r.situacao, r.viagem_urgente, r.justificativa_urgencia_viagem) == ("", "NA", "NULL")
    assert r.codigo_orgao_superior == "  padded  "
    assert r.nome_orgao_superior == 'aspas "x"'
    assert r.codigo_orgao_solicitante == "semi;colon"
    assert r.nome_orgao_solicitante == "line1\r\nline2"
    counts = {(r.path.split("/")[-1][:-4], r.raw_table): r.rows for r in ingest.raw_load_counts_of(archives).collect()}
    assert counts[("ok_extra", "raw_viagem")] == 3
    assert counts[("ok_lf", "raw_trecho")] == 2
    assert {k[0] for k in counts} == {"ok_tricky", "ok_lf", "ok_extra"}


def test_records_and_header_checks(archives):
    facts = {(r.path.split("/")[-1][:-4], r.file_name): r for r in ingest.file_facts(archives).collect()}
    assert facts[("unclosed", "2025_Passagem.csv")].unclosed_quote
    assert facts[("unclosed", "2025_Passagem.csv")].records == 2
    assert facts[("long_row", "2025_Pagamento.csv")].malformed == 1
    assert facts[("header_only", "2025_Viagem.csv")].records == 0
    assert facts[("leg_header_no_space", "2025_Trecho.csv")].header[0] == "Identificador do processo de viagem"
    assert not facts[("leg_header_no_space", "2025_Trecho.csv")].header_ok
    assert facts[("ok_lf", "2025_Trecho.csv")].header == TRECHO.header


def test_landing_folder_read_through_binary_files(spark, tmp_path):
    from archive_builder import good_members, make_zip
    from trilha.sources.archives import read_landing

    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.zip").write_bytes(make_zip(good_members(3)))
    (landing / "b.zip").write_bytes(make_zip({k: v for k, v in good_members(1).items() if k != "2025_Trecho.csv"}))
    (landing / "notes.txt").write_text("not an archive")
    archives = read_landing(spark, str(landing))
    assert archives.count() == 2
    got = {r.path.split("/")[-1]: (r.status, list(r.reasons)) for r in ingest.archive_verdicts(archives).collect()}
    assert got == {"a.zip": ("accepted", []), "b.zip": ("rejected", ["missing:2025_Trecho.csv"])}
    counts = {r.raw_table: r.rows_loaded for r in ingest.rows_per_table(ingest.raw_load_counts_of(archives)).collect()}
    assert counts == {"raw_viagem": 3, "raw_pagamento": 3, "raw_passagem": 3, "raw_trecho": 3}


def _protected(content: bytes) -> bytes:
    """The archive with its members marked as password-protected (made up for the test)."""
    content = bytearray(content)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = content.find(mark)
        while at >= 0:
            content[at + flags] |= 1
            at = content.find(mark, at + 4)
    return bytes(content)


def _with_damaged_member() -> bytes:
    """A complete ZIP whose last member fails its checksum (made up for the test)."""
    content = bytearray(make_zip(good_members()))
    at = content.rfind(b"PK\x03\x04")
    content[at + 60] ^= 0xFF
    return bytes(content)


def test_odd_archives_get_verdicts_and_do_not_stop_others(spark, tmp_path):
    rows = [
        archive_row("/in/empty.zip", make_zip({})), archive_row("/in/protected.zip", _protected(make_zip(good_members()))),
        archive_row("/in/damaged.zip", _with_damaged_member()), archive_row("/in/good.zip", make_zip(good_members())),
    ]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "delivery_archives.parquet"))
    folder = str(tmp_path)
    verdicts = {r.path: (r.status, r.reasons) for r in ingest.archive_validation_report(spark, folder).collect()}
    assert verdicts["/in/good.zip"] == ("accepted", [])
    assert verdicts["/in/empty.zip"][0] == "rejected" and len(verdicts["/in/empty.zip"][1]) == 4
    assert verdicts["/in/protected.zip"] == verdicts["/in/damaged.zip"] == ("rejected", ["bad_archive"])
    paths = {r.path: r.members for r in ingest.check_archive_paths(spark, folder).collect()}
    assert paths == {"/in/empty.zip": 0, "/in/protected.zip": None, "/in/damaged.zip": None, "/in/good.zip": 4}
    missing = [r for r in ingest.check_manifest(spark, folder).collect() if r.path == "/in/empty.zip"]
    assert [r.status for r in missing] == ["missing"] * 4
    assert {r.path for r in ingest.decode_cp1252_check(spark, folder).collect()} == {"/in/good.zip"}
    assert {r.path for r in ingest.expand_archives(spark, folder).collect() if r.error is None} == {"/in/good.zip"}


def test_a_lone_carriage_return_does_not_end_a_record(spark, tmp_path):
    members = good_members(n=1)
    width = len(VIAGEM.columns)
    line = ";".join(["a\rb", *["x"] * (width - 1)])
    members[VIAGEM.file_name] = f"{header_line(VIAGEM)}\r\n{line}\r\n{line}\n".encode("cp1252")
    spark.createDataFrame([archive_row("/in/a.zip", make_zip(members))], ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "delivery_archives.parquet"))
    facts = {r.file_name: r for r in ingest.check_csv_records(spark, str(tmp_path)).collect()}[VIAGEM.file_name]
    assert (facts.records, facts.malformed, facts.unclosed_quote) == (2, 0, False)
    assert {r[1 if "path" in r.asDict() else 0] for r in ingest.scan_trip_files(spark, str(tmp_path)).select("path", VIAGEM.columns[0][0]).collect()} == {"a\rb"}


def test_a_strict_load_lists_every_rejected_archive(spark, tmp_path):
    from trilha.plans import load

    archives = spark.createDataFrame([archive_row(f"/in/{i}.zip", b"no archive") for i in range(25)], ARCHIVE_SCHEMA)
    with pytest.raises(load.RejectedInput) as raised:
        load.load_raw_snapshot(spark, archives, str(tmp_path / "raw"), strict=True)
    assert spark.read.parquet(raised.value.path).count() == 25
