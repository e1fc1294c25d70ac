"""The corpus jobs over a folder of text tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.llm import hard_negatives, lattice_scores, licence_notices, metric_tree, packing, personal_data, phrases, piece_encoding, quality_rules, shingle_join, token_counts, toxicity, word_encoding
from thermogrid.llm.storage import read_documents, read_labels

EXACT_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def _fold(folds: int) -> Column:
    """Fold of a document by its id, the same in every table and run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def text_likelihood_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six folds in seven."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text", (_fold(7) != 2).alias("training"))
    scored = lattice_scores.score_texts(docs, "piece_bpe_32k.model")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners, by inner product, of every fiftieth embedding."""
    vectors = metric_tree.whole_number_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return metric_tree.largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def labelled_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Up to ten hard negatives for each of the five best positives of every hundredth embedding."""
    vectors = metric_tree.whole_number_vectors(embeddings, "label")
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def licence_notices_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    return licence_notices.notice_report(read_documents(spark, sf_dir), EXACT_NOTICES)


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_documents(spark, sf_dir))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in five is held out from learning, to measure accuracy on."""
    docs = read_documents(spark, sf_dir)
    model = toxicity.fit(docs, read_labels(spark, sf_dir).where(_fold(5) != 0))
    return model.scored(docs.select("doc_id", "text")).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge(read_documents(spark, sf_dir), read_labels(spark, sf_dir))


def token_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.token_count_report(read_documents(spark, sf_dir), "byte_bpe_50k.json")


def packed_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.packed_documents(read_documents(spark, sf_dir), "word_bpe_49k.json")


def piece_encoding_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to it again."""
    return piece_encoding.encode_documents(read_documents(spark, sf_dir), "piece_bpe_32k.model")


def collocations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(read_documents(spark, sf_dir))


def word_encoding_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to, to compare stored encodings with."""
    tokenizer = "word_bpe_49k.json"
    encoded = word_encoding.encode_documents(read_documents(spark, sf_dir).select("doc_id", "text"), tokenizer).drop("text")
    return word_encoding.decode_documents(encoded, tokenizer).select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return shingle_join.near_duplicate_groups(read_documents(spark, sf_dir))
