"""The operators of this package over whole tables.

Each function takes ``(spark, root)``, where ``root`` is the folder that holds
the input tables, and returns one DataFrame with the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mietwerk.llm.collocations import collocations
from mietwerk.llm.embedding_dedup import near_duplicate_vectors
from mietwerk.llm.hard_negatives import hard_negatives
from mietwerk.llm.language import fit_languages, fold, identify_languages
from mietwerk.llm.language_model import score_texts
from mietwerk.llm.licenses import find_licenses
from mietwerk.llm.merge_dropout import decode_ids, encode_with_dropout
from mietwerk.llm.nearest import nearest
from mietwerk.llm.packing import pack_documents
from mietwerk.llm.passages import remove_repeated_passages
from mietwerk.llm.shingle_join import near_duplicates
from mietwerk.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from mietwerk.llm.warc import archive_pages


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def word_tokenizer_file() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    pieces = pack_documents(_table(spark, root, "documents"), word_tokenizer_file(), end_id=2, width=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document after the removal of all 35-word windows that occur twice."""
    rows = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"), length=35)
    return rows.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document: four-word shingles, similarity 0.85 or more."""
    rows = near_duplicates(_table(spark, root, "documents").select("doc_id", "text"), size=4, percent=85)
    return rows.select("doc.doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", F.coalesce(F.crc32(F.col("doc.doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def fit_labelled_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the rows of ``labels`` outside the held-out quarter, and from unlabelled texts of ``docs``."""
    marked = labels.where(F.coalesce(fold(4) != 2, F.lit(False))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = marked.agg(F.avg("toxic")).first()[0]
    confirmed = docs.select("doc_id", "text").join(marked.where("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    return fit_toxicity(confirmed, docs, prior=share or 0.0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document; scores of 0.3 and more count as toxic."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = fit_labelled_toxicity(docs, _table(spark, root, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc.doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return score_toxicity(docs, model).select("doc.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of 0.93 or more."""
    rows = near_duplicate_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding", "label"), least=0.93)
    return rows.select("doc.vec_id", "n_links", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it stands in web archives that were written, normalised and read back."""
    return archive_pages(_table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    rows = find_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def varied_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document under merge dropout, and whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_with_dropout(_table(spark, root, "documents").select("doc_id", "text"), model, dropout=0.1, seed=7)
    return decode_ids(encoded, model).select("doc.doc_id", F.size("ids").alias("n_tokens"), "ids",
                                             (F.col("decoded") == F.coalesce("doc.text", F.lit(""))).alias("lossless"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with every seventh label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations(_table(spark, root, "documents").select("lang", "text"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """log10 probabilities of every document, learnt from six sevenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    rows = score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), ~held_out, word_tokenizer_file())
    return rows.select("doc.doc_id", "doc.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
