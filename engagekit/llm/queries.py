"""One function per operator over a folder of tables, each over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.fingerprints import as_text, edited_fingerprints, resemblance
from engagekit.llm.language import identified_languages, language_filters
from engagekit.llm.line_dedup import without_repeated_lines
from engagekit.llm.mixing import mixed_copies
from engagekit.llm.near_dedup import near_duplicates
from engagekit.llm.packing import packed_sequences
from engagekit.llm.personal_data import KINDS, count_of, listed, personal_data
from engagekit.llm.quality import quality_classifier, quality_scores, text_statistics
from engagekit.llm.tables import stored
from engagekit.llm.token_files import read_token_files, write_token_files
from engagekit.llm.token_ids import tokenizer_definition
from engagekit.llm.toxicity import toxic_passages, toxicity_classifier
from engagekit.llm.vector_codes import codebook_digest, vector_codes
from engagekit.llm.vector_dedup import near_duplicate_vectors
from engagekit.operators.ranking import running_position
from engagekit.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group, and the one that stays of each."""
    return near_duplicates(table(spark, folder, "documents"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links and near-duplicate group within its label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that recur across documents."""
    left = without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), counts=True)
    text = F.coalesce("text", F.lit(""))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    mix = mixed_copies(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packed_sequences(table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """What token files of all documents hold when they are read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_definition("byte_bpe_50k.json"), end_id=2)
    read = read_token_files(spark, path)
    found = stored(read.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-checksums")
    return running_position(found, [F.asc("doc_id")], "n_tokens", running_col="until").select(
        "doc_id", (F.col("until") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    found = edited_fingerprints(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind each document has, and where."""
    found = personal_data(table(spark, folder, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))


def fold(folds: int) -> Column:
    """The fold of a row: the CRC-32 of its doc_id's digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the good ones outside the held-out fold."""
    described = stored(text_statistics(table(spark, folder, "documents")), "text-statistics")
    held_out = fold(4) == 2
    model = quality_classifier(described.where(~held_out), table(spark, folder, "labels").where("quality = 1").where(~held_out))
    return quality_scores(described, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those outside the held-out fold."""
    docs = table(spark, folder, "documents")
    held_out = fold(3) == 1
    found = identified_languages(docs, language_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones outside the held-out fold, and its toxic passages."""
    docs, held_out = table(spark, folder, "documents"), fold(3) == 1
    model = toxicity_classifier(docs.where(~held_out), table(spark, folder, "labels"))
    return toxic_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code, its error and that of all vectors with its label."""
    found, book = vector_codes(table(spark, folder, "embeddings"))
    codes = stored(found, "vector-codes")
    # Dealing the few sums anew leaves the join free to split a very common label.
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).hint("rebalance")
    return codes.join(errors, codes["label"].eqNullSafe(errors["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(book)).alias("codebooks_sha256"))
