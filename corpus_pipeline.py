"""Clean a document table and pack it for training, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps,
with the columns of the input; the last returns packed sequences. Results are written as
Parquet between the stages, so that a stage that fails can run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm import language_id, packing, quality_rules, simhash, substring_dedup
from leakguard.session import fresh_dir

#: More bits than random letters need: such a text is not in any language known.
MAX_BITS_PER_BYTE = 6.5


def _whole(docs: DataFrame) -> DataFrame:
    """The documents' columns as one, so that no added column can clash with them."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text", "lang", "doc_id")


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language; those without letters, or unlike any language, go."""
    model = language_id.train(docs, key="doc_id")
    found = language_id.identify_language(_whole(docs), model, ["document"])
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE)
    return found.where(known).select("document.*")


def of_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    judged = quality_rules.judge(_whole(docs), quality_rules.learn_references(docs), ["document"])
    return judged.where("kept").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, "doc_id")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents with nothing left go."""
    return substring_dedup.cut_repeats(docs, "doc_id")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(spark, docs)


STAGES = [
    ("language ID", identified),
    ("quality rules", of_quality),
    ("SimHash near-dedup", without_near_duplicates),
    ("substring dedup", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
