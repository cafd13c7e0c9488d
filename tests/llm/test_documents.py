"""Near-duplicates, lines, fingerprints, mixing and personal data against plain versions of the rules."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from engagekit.llm.fingerprints import K, containment, distinct_shingles, edited_fingerprints, fingerprint, merged, resemblance
from engagekit.llm.line_dedup import line_bitmaps, without_repeated_lines
from engagekit.llm.mixing import mixed_copies
from engagekit.llm.near_dedup import near_duplicates
from engagekit.llm.personal_data import label_probabilities, personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets, component = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates(none).count() == 0


def test_repeated_lines_stay_in_the_largest_document(docs, texts, none):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {i: text and "\n".join(x for x in text.split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3
                                      or max(holders[key(x)]) == i) for i, text in texts}
    found = without_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert expected[18] == texts[-1][1] and expected[13] == "a\nb"
    assert without_repeated_lines(none).count() == 0
    repeated = docs.union(docs.where("doc_id = 13")).union(docs.selectExpr("null", "text", "source", "id", "keep").limit(2))
    assert without_repeated_lines(repeated).count() == len(texts) + 3
    assert line_bitmaps(repeated).count() == len(texts)


def test_fingerprints_estimate_likeness(docs, texts, none):
    long = docs.where("doc_id in (1, 12)").select(fingerprint(F.col("text")).alias("f"), "text")
    for row in long.select(distinct_shingles(F.col("f")).alias("n"), F.size("f").alias("size"), "text").collect():
        assert row.n == pytest.approx(len(shingles(row.text)), rel=0.3)
        assert row["size"] <= K
    parts = docs.where("doc_id = 1").select(fingerprint(F.col("text")).alias("a"), fingerprint(F.lit("one two three four five six")).alias("b"))
    both = parts.select(merged(F.col("a"), F.col("b")).alias("m"), "a", "b").select(
        containment(F.col("b"), F.col("m")).alias("inside"), resemblance(F.col("a"), F.col("a")).alias("same"), F.size("m").alias("n"))
    row = both.first()
    assert row.inside == pytest.approx(1, abs=0.01) and row.same == 1 and row.n == len(shingles(texts[0][1])) + 2
    found = {r.doc_id: r for r in edited_fingerprints(docs).select("doc_id", "edited", "n_chars", "fingerprint").collect()}
    for (i, text), (_, following) in zip(texts, [*texts[1:], texts[0]]):
        text, moved = text or "", len(text or "") // 4
        assert found[i].edited == text[:len(text) - moved] + (following or "")[:moved]
    assert found[1].fingerprint == found[2].fingerprint and found[7].fingerprint == []
    assert edited_fingerprints(none).count() == 0


def test_mix_comes_near_targets_and_repeats_no_document_too_often(spark, none):
    # Made-up sources of 100, 300 and 10 documents of 1 to 20 words.
    rows = [(i, "w " * (i % 20 + 1), s) for i, s in enumerate("a" * 100 + "b" * 300 + "c" * 10)] + [(999, None, None)]
    mixed = mixed_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.collect()
    assert sorted(found) == sorted(mixed.repartition(5).collect()) and len(found) == len(rows)
    taken, targets = defaultdict(int), {}
    for r in found:
        assert r["size"] == len((rows[r.doc_id][1] if r.doc_id < 999 else "").split()) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        targets[r.source] = r.target
    total = sum(r["size"] for r in found)
    sizes = {s: sum(r["size"] for r in found if r.source == s) for s in "abc"}
    # Weights 5, 2, 1 and, for the null source, 5 again; c and the empty null source reach their limit.
    assert targets["c"] == 3 * sizes["c"] and targets[None] == 0 and targets["a"] / targets["b"] == pytest.approx(5 / 2)
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in taken)
    assert mixed_copies(none).count() == 0


def test_personal_data_is_found_where_it_is(spark, none):
    # Made-up addresses, numbers and credentials.
    rows = [(1, "é me.x@mail.example.com, 10.0.0.255 10.0.0.256, 4539 1488 0343 6467"), (2, "+1 (555) 010-9999 1"), (3, None),
            (4, "a@b.c_x@d.e " * 200), (5, "1 " * 5000), (6, 'token = "0f3b5a7c9d1e2f4a6b8c0d1e" and'), (7, "1.2.3.4.5.6.7.8")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.base] for i, r in found.items()}
    assert spans[1] == [("email", 2, 23), ("ip", 25, 35), ("card", 48, 67)]
    assert spans[2] == [("phone", 0, 19)] and spans[3] == [] and spans[5] == []
    assert spans[4][:3] == [("email", 0, 5), ("email", 5, 11), ("email", 12, 17)] and len(spans[4]) == 400
    assert spans[7] == [("ip", 0, 7), ("ip", 8, 15)]
    assert [(s.start, s.end) for s in found[6].added] == [(9, 33)]
    assert personal_data(none).count() == 0


def test_votes_that_agree_are_trusted():
    true = label_probabilities({(1, 1, 1): 30, (1, 1, 0): 20, (-1, -1, 0): 200, (-1, -1, -1): 50, (-1, 1, 0): 3})
    assert true[1, 1, 1] > 0.9 and true[1, 1, 0] > 0.9 and true[-1, -1, 0] < 0.1


def test_a_labeler_that_votes_at_random_has_no_influence():
    # One span in a hundred is true; the third labeler's votes say nothing about it.
    true = label_probabilities({(1, 1, 1): 50, (1, 1, -1): 50, (-1, -1, 1): 4950, (-1, -1, -1): 4950})
    assert min(true[1, 1, 1], true[1, 1, -1]) > 0.95 and max(true[-1, -1, 1], true[-1, -1, -1]) < 0.05
