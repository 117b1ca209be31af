"""Tokens, packing and web archives: exact round trips and comparisons with the tokenizers' own results."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from trilha.llm import byte_bpe, packing, warc

TEXTS = ["", "It's  fine.\nNext line, 123 times", "Größe élève ñandú", "漢字かな 😀👍🏽 é", "<|endoftext|> a\x1cb c", "word" * 3000, "a " * 9000, "BELEDİYESİ. İ, (İ)!", None]


def _folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


def test_transducer_equals_tiktoken_and_decodes_in_parts():
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(_folder(), "byte_bpe_multi_50k.tiktoken")
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    ours, chosen = byte_bpe.Codec(path), random.Random(0)
    letters = "abcdest theingéçß \n\t\x85019²漢字かなرعب😀́.!?'"
    for text in [*filter(None, TEXTS), *("".join(chosen.choices(letters, k=chosen.randrange(1, 40))) for _ in range(2000))]:
        ids = np.frombuffer(ours.encode(text), "<u4")
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert "".join(ours.decode(np.split(ids, range(1, min(len(ids), 50))))) == text


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(_folder(), "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id long, text string")
    got = packing.pack(packing.token_pieces(docs, path, 512), 512).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = set()
    for doc, text in enumerate(TEXTS * 5):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        expected |= {(doc, at // 512, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes())) for at in range(0, len(ids), 512)}
    assert set(zip(got.id, got.piece, got.start, got.length, got.ids_crc32)) == expected
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 512
    assert got.sequence_id.nunique() <= max(-(-got.length.sum() // 512), (got.length > 256).sum()) + 1


def test_the_fullest_combination_is_found():
    chosen = random.Random(4)
    for _ in range(50):
        counts = {chosen.randrange(3, 40): chosen.randrange(1, 4) for _ in range(5)}
        items = [n for n, c in counts.items() for _ in range(c)]
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums if s + n <= 60}
        found = packing.fullest_combination(counts, 60)
        assert sum(n * c for n, c in found.items()) == max(sums) and all(c <= counts[n] for n, c in found.items())


@pytest.mark.parametrize("split", [50, 1000, 1 << 20])
def test_archives_read_back_from_any_split(spark, tmp_path, split):
    pages = [(i, f"http://a/{i}\r\nX: y" if i % 5 else None, t) for i, t in enumerate([*TEXTS, "page", "page", "", "x" * 200_000])]
    files = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "warc"))
    got = {int(r.record_id): r for r in warc.read_warc(files, split).collect()}
    texts = {i: (t or "").encode() for i, _, t in pages}
    assert len(got) == len(pages)
    for i, text in texts.items():
        first = min(j for j, other in texts.items() if other == text)
        assert got[i].payload_bytes == len(text)
        assert (got[i].refers_to, got[i].record_type) == ((None, "response") if first == i else (str(first), "revisit"))
        assert got[i].payload == (text if first == i else None) and got[i].payload_digest == got[first].payload_digest


def test_a_damaged_record_is_passed_over(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"text {i} " * 50) for i in range(20)], "page_id long, url string, html string").coalesce(1)
    file = warc.write_warc(pages, str(tmp_path / "warc")).first()
    content = bytearray(open(file.path, "rb").read())
    content[len(content) // 2 : len(content) // 2 + 6] = b"\x00" * 6
    with open(file.path, "wb") as out:
        out.write(content)
    files = spark.createDataFrame([(file.path, len(content))], "path string, bytes long")
    assert 18 <= warc.read_warc(files).count() <= 19


def test_header_names_in_any_case_and_lengths_that_are_none():
    record = b"WARC/1.0\r\nwarc-type:response\r\nWARC-RECORD-ID: <urn:a>\r\ncontent-length: %s\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody"
    assert warc.parse_record(record % b"23")["payload"] == b"body"
    assert warc.parse_record(record % b"many") is None and warc.parse_record(record.replace(b"content-length", b"x") % b"23") is None
