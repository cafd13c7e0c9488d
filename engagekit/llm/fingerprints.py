"""Document fingerprints: bottom-k sketches of word shingles, in built-in functions only.

A fingerprint holds the K smallest 64-bit hashes of a text's distinct runs of
five words (or of its whole word sequence, if shorter). Fingerprints of parts
merge into that of the whole, and two fingerprints estimate how many shingles
either text has, how alike the texts are and how much of one is in the other.
Texts with at most K shingles are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.tables import documents
from engagekit.operators.ranking import running_position

#: Hashes in a fingerprint: estimates of likeness are off by about 1 / (2 * sqrt(K)) at most.
K = 128
WIDTH = 5
GAPS = r"[\x20\x09-\x0D]+"


def smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, K)


def fingerprint(text: Column) -> Column:
    """The ascending smallest hashes of a text's shingles; empty for null and for texts without words."""
    words = F.transform(F.filter(F.split(text, GAPS), lambda w: w != ""), lambda w: F.xxhash64(w))
    # As the only element of an array, the words are split once and read by every window.
    hashes = F.transform(F.filter(F.array(words), lambda w: F.size(w) > 0), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WIDTH, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WIDTH)])))
    return F.coalesce(smallest(F.array_distinct(F.flatten(hashes))), F.array().cast("array<long>"))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two parts together, from the parts' fingerprints."""
    return smallest(F.array_union(a, b))


def distinct_shingles(a: Column) -> Column:
    """The estimated number of distinct shingles: exact below K, else from how densely the hashes lie."""
    covered = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < K, F.size(a).cast("double")).otherwise((K - 1) / covered)


def resemblance(a: Column, b: Column) -> Column:
    """The estimated intersection over union of two texts' shingles; 1 if neither has any."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second has too; 1 if it has none."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents, of the next ones and of edited copies, to see how far estimates hold.

    A document's edited copy has the last quarter of its characters replaced by
    the first as many of the next document in ascending doc_id order; the last
    document is followed by the first. Returns (doc_id, n_chars, edited,
    fingerprint, edited_fingerprint, next_fingerprint). Null texts are empty and
    rows with a null doc_id are left out. doc_ids are taken to be unique: rows that
    repeat one are each paired with all texts of that doc_id.
    """
    texts = documents(docs).where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("fingerprint", fingerprint(F.col("text")))
    sizes = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.lit(1).alias("one"))
    placed = running_position(sizes, [F.asc("doc_id")], "one", running_col="until", total_col="total")
    following = placed.select(F.col("doc_id").alias("next_id"), F.col("position").alias("at"))
    pairs = placed.join(following, F.col("position") % F.col("total") + 1 == F.col("at")).select(
        F.col("doc_id").alias("of"), "next_id", "n_chars", F.floor(F.col("n_chars") / 4).cast("int").alias("moved"))
    added = marked.join(pairs, F.col("doc_id") == F.col("next_id")).select(
        "of", "n_chars", "moved", F.expr("left(text, moved)").alias("added"), F.col("fingerprint").alias("next_fingerprint"))
    edited = F.concat(F.expr("left(text, int(n_chars) - moved)"), "added")
    return (marked.join(added, F.col("doc_id") == F.col("of"))
            .select("doc_id", "n_chars", edited.alias("edited"), "fingerprint", "next_fingerprint")
            .withColumn("edited_fingerprint", fingerprint(F.col("edited"))))
