"""The columns that queries over a folder of tables return, against plain versions of their rules."""

import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from engagekit.llm import queries


@pytest.fixture(scope="module")
def folder(docs):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ids(name: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files(spark, folder, texts):
    found, start = {r.doc_id: r for r in queries.token_file_round_trip(spark, folder).collect()}, 0
    for i, text in texts:
        expected = ids("byte_bpe_50k.json", text, 2)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_packed_pieces(spark, folder, texts):
    found = queries.packed_documents(spark, folder).collect()
    for i, text in texts:
        expected, at = ids("word_bpe_49k.json", text, 1), 0
        for r in sorted((r for r in found if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(expected) and r.offset + r.length <= 2048
            assert r.ids_crc32 == zlib.crc32(expected[at:at + r.length].tobytes())
            at += r.length
        assert at == len(expected)


def test_fingerprints_of_edited_texts(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    for (i, text), (_, following) in zip(texts, [*texts[1:], texts[0]]):
        text, moved = text or "", len(text or "") // 4
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == sha(text[:len(text) - moved] + (following or "")[:moved])
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1


def test_lines_left(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_line_dedup(spark, folder).collect()}
    assert {i: r.n_lines for i, r in found.items()} == {i: (text or "").count("\n") + 1 for i, text in texts}
    assert {i: r.n_dropped for i, r in found.items() if r.n_dropped} == {13: 1, 14: 2, 15: 1}
    assert found[13].kept_sha256 == sha("a\nb") and found[7].kept_sha256 == sha("")


def test_words_taken_by_the_mix(spark, folder, texts):
    found = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    for i, text in texts:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert found[i]["size"] == size and found[i].taken in {0, size, 2 * size, 3 * size}


def test_personal_data_digest(spark, folder, texts):
    found = queries.document_personal_data(spark, folder).collect()
    assert len(found) == len(texts)
    assert all(r.n_email == r.n_ip == r.n_card == r.n_phone == 0 and r.base_sha256 == sha("") and r.spans == "" for r in found)
