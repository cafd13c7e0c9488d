"""Packing and token files as round trips; vectors against all pairs; models by held-out accuracy."""

import os
import random
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagekit.llm.components import connected_components
from engagekit.llm.language import identified_languages, language_filters
from engagekit.llm.packing import fillings, packed_sequences
from engagekit.llm.quality import quality_classifier, quality_scores, text_statistics
from engagekit.llm.token_files import FREQUENT, all_ids, compressed, expanded, read_range, read_token_files, write_token_files
from engagekit.llm.token_ids import Encoder, tokenizer_definition
from engagekit.llm.vector_dedup import near_duplicate_vectors


def plain_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_alone_give_the_ids_of_the_text(name, texts):
    odd = ["a\0b c\0 \0 d", " \0 \0 ", "don't (Yes), no... WHAT?! a'' x_y 3.5%", "a\x85 b   c  ", "the cat, The Cat. " * 50,
           "a <|endoftext|> b<|startoftext|>", "  two  spaces ", "it's 'quoted' \n x", "é ́x   y", "1,000.5 – x",
           "a Straße,\nÉtà. Ñ\nb' s' \n's it's\ns x'\nll ª² e\u0301é É×é \u0130x"]
    encoder = Encoder(tokenizer_definition(name))
    every = [t for _, t in texts if len(t or "") < 50_000] + odd
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.texts(every)] == [plain_ids(name, t) for t in every]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_are_shared_by_texts_and_cut_where_the_tokenizer_parts_them(name):
    encoder = Encoder(tokenizer_definition(name))
    list(encoder.texts(["the word, the word.\nword", "the word! 12 word's", None, ""]))
    assert set(encoder.pieces) == {"the", " the", " word", "word", ",", ".", "!", "\n", " 12", "'s"}
    # Texts made up for the test: spaces, marks and accents of all kinds in any order.
    parts = [*" \n\t'.,-3aA\u00e9\u00d7\u0301\u0338\u00a0\u2003\u3000\x85\x1c\0\u044f\u201c\u4e2d\u212a\u0130", " the", "'s", "'ll", "  ", "\n\n"]
    choose = random.Random(1)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 12))) for _ in range(5000)]
    plain = Tokenizer.from_str(tokenizer_definition(name))
    plain.encode_special_tokens = True
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.texts(texts)] == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_memory_for_encoding_does_not_grow_with_the_texts_of_a_batch():
    encoder = Encoder(tokenizer_definition("word_bpe_49k.json"))
    peaks = []
    for copies in (1000, 1000, 4000):
        texts = ["one word, 12 words. " * 100] * copies
        tracemalloc.start()
        assert sum(1 for _ in encoder.texts(texts)) == copies
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[2] < 1.5 * peaks[1]


def test_packed_pieces_make_up_documents_and_windows(docs, texts, none):
    definition = tokenizer_definition("word_bpe_49k.json")
    found = packed_sequences(docs, definition, window=256).collect()
    for i, text in texts:
        pieces = sorted((r.start, bytes(r.ids)) for r in found if r.doc_id == i)
        assert np.frombuffer(b"".join(x for _, x in pieces), "<u4").tolist() == [*plain_ids("word_bpe_49k.json", text), 1]
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert packed_sequences(none, definition).count() == 0
    assert packed_sequences(docs.union(docs.selectExpr("null", "text", "source", "id", "keep")), definition).where("start = 0").count() == 2 * len(texts)


def test_fillings_use_every_rest_once_and_fill_closely():
    counts = {length: length % 7 + 1 for length in range(1, 100)}
    used: dict[int, int] = {}
    found = fillings(counts, 100)
    for filling, times in found:
        assert sum(length * n for length, n in filling.items()) <= 100
        for length, n in filling.items():
            used[length] = used.get(length, 0) + n * times
    assert used == counts
    assert sum(times for _, times in found) <= 1 + -(-sum(length * n for length, n in counts.items()) // 100)


def test_token_files_round_trip(spark, docs, texts, none):
    definition = tokenizer_definition("byte_bpe_50k.json")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_token_files(docs, f"{path}/all", definition, end_id=2)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, f"{path}/all").collect()}
    assert found == {i: [*plain_ids("byte_bpe_50k.json", text), 2] for i, text in texts}
    write_token_files(none, f"{path}/none", definition, end_id=2)
    assert read_token_files(spark, f"{path}/none").count() == 0


@pytest.mark.parametrize("ids", [[0] * 1001, [5], [1, 2] * 300 + [1, 2, 3] * 200, list(range(500)) * 20])
def test_ranges_of_compressed_ids(ids):
    ids = np.array(ids, np.uint32)
    first, sequence, left, right, length = compressed(ids)
    assert (expanded(sequence, first, left, right) == ids).all()
    assert (all_ids(sequence, first, left, right, length) == ids).all()
    _, times = np.unique(sequence[:-1] << 32 | sequence[1:], return_counts=True)
    assert times.max(initial=0) < 2 * FREQUENT and (len(set(ids.tolist())) == 1 or times.max(initial=0) < FREQUENT)
    block = {"first_symbol": first, "sequence": sequence, "left": left, "right": right, "length": length}
    for start in range(0, len(ids), 97):
        assert (read_range(block, start, min(50, len(ids) - start)) == ids[start:start + 50]).all()


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(300, 24))
    x[100:200] = x[0] + random.normal(size=(100, 24)) * 0.08
    x[200:220] = x[1]
    rows = [(i, [float(v) for v in row], i % 7 == 0 and 1 or 0) for i, row in enumerate(x)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 24, 0), (903, [1.0, None], 0), (904, [float("nan")] * 24, 0), (905, rows[0][1], None)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(300, dtype=bool)
    component = np.arange(300)
    for _ in range(20):
        component = np.minimum(component, np.where(linked, component[None, :], 300).min(axis=1))
    assert [found[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(300)] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(5, 5), (7, None)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 30)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_languages_of_held_out_documents(spark, data_dir, docs, none):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    filters = language_filters(rows.where("doc_id % 2 = 0"))
    found = identified_languages(rows.where("doc_id % 2 = 1"), filters).join(rows, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in identified_languages(docs, filters).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (7, 8, 9)) and odd[10].lang_pred != "und"
    assert {r.lang_pred for r in identified_languages(docs, language_filters(rows.limit(0))).collect()} == {"und"}
    assert identified_languages(none, filters).count() == 0


def test_quality_of_held_out_documents(spark, data_dir, docs, none):
    described = text_statistics(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")).cache()
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "quality")
    model = quality_classifier(described.where("doc_id % 4 != 0"), labels.where("quality = 1 and doc_id % 4 != 0"))
    held_out = quality_scores(described.where("doc_id % 4 = 0"), model).join(labels, "doc_id").collect()
    good, bad = (np.array([r.score for r in held_out if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert (good >= 0.7).mean() > 0.8 and (bad >= 0.7).mean() < 0.2
    assert quality_scores(text_statistics(docs), model).where(F.col("score").between(0, 1)).count() == docs.count()
    assert quality_classifier(described, labels.limit(0)) is None and quality_scores(text_statistics(none), None).count() == 0
