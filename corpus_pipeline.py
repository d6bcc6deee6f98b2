"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of input
tables, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mietwerk.llm.language import in_known_languages
from mietwerk.llm.packing import pack_documents
from mietwerk.llm.passages import remove_repeated_passages
from mietwerk.llm.queries import fit_labelled_toxicity, word_tokenizer_file
from mietwerk.llm.shingle_join import near_duplicates
from mietwerk.llm.staging import staged
from mietwerk.llm.toxicity import score_toxicity


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without any letter and those in no language that the labelled ones have."""
    return in_known_languages(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = fit_labelled_toxicity(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.5").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(docs, size=5, percent=80).where("kept").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes passages of 35 and more words that occur twice out of the texts."""
    cut = remove_repeated_passages(docs, length=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the texts into sequences of 4,096 tokens."""
    return pack_documents(docs, word_tokenizer_file(), end_id=2, width=4096)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
