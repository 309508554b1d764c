"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns, so columns outside the ``documents``
schema pass through unchanged. All columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from scorevigil.llm.corpus import read_table
from scorevigil.llm.decontamination import decontaminate
from scorevigil.llm.line_dedup import remove_aligned_blocks
from scorevigil.llm.quality import drop_low_quality
from scorevigil.llm.queries import packing_plan
from scorevigil.llm.simhash import drop_near_duplicates
from scorevigil.storage import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including those with no words.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and update ``n_chars`` for modified rows.

    Documents that lose all their text are dropped as duplicates. Text that was already null or empty is unchanged.
    """
    deduped = remove_aligned_blocks(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (doc_id, text)) AS others")
    )
    deduped = deduped.filter("size(removed) = 0 OR text <> ''")
    n_chars = expr("IF(size(removed) > 0, length(text), others.n_chars)")
    updated = deduped.withColumn("others", col("others").withField("n_chars", n_chars))
    return updated.select("doc_id", "text", "others.*").to(docs.schema.toNullable())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row for the earliest document in each cluster.

    Clusters are connected components of documents whose SimHashes (three-word shingles) are within Hamming distance 2.
    Null and empty texts all hash to zero, so at most one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Documents with null or empty text have no words to match and are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 2048-token sequences. Null or empty text counts as one end-of-document token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_copied_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
