"""A corpus pipeline: from raw documents to packed training sequences.

Each stage works on all that the one before it kept and returns the columns of
``documents``; the last returns the pieces of the packed sequences. An empty
table gives an empty table in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.language import UNKNOWN, identified_languages, language_filters
from engagekit.llm.line_dedup import without_repeated_lines
from engagekit.llm.mixing import mixed_copies
from engagekit.llm.near_dedup import near_duplicates
from engagekit.llm.packing import packed_sequences
from engagekit.llm.tables import stored
from engagekit.llm.token_ids import tokenizer_definition


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without a recognised one go.

    Null texts, texts without letters and rows without a doc_id go as well. Rows
    of one doc_id stay together, if one of them has a recognised language.
    """
    found = identified_languages(docs, language_filters(docs)).where((F.col("lang_pred") != UNKNOWN))
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across documents; ``n_chars`` follows the text.

    Every row stays, repeated ones and those with nulls included.
    """
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents without words are in no group and stay; rows without a doc_id go.
    Repeated rows of one doc_id are one document and stay or go together.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Every row is a document of its own, whatever its doc_id; a null source is a
    source like others. Documents without words add nothing to the mix but may stay.
    """
    # Numbered rows are written, so that each keeps its number when it is read again.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = mixed_copies(rows.select(F.col("_row").alias("doc_id"), "text", "source")).where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("_row"), F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode("_copies")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed sequences, with their token ids.

    Every row is packed, also repeated ones; a null text is its end id alone.
    """
    return packed_sequences(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
