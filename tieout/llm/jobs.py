"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.decontamination import PositionalIndex, measure_contamination
from tieout.llm.embeddings import near_duplicate_vectors
from tieout.llm.jaccard import near_duplicate_groups
from tieout.llm.language import LanguageModel, fit_language_model
from tieout.llm.packing import pack_sequences, tokenize_into_pieces
from tieout.llm.quality import fit_quality_model
from tieout.llm.sharding import assign_shards
from tieout.llm.tokens import Encoder
from tieout.llm.toxicity import fit_toxicity_model
from tieout.llm.training import in_fold
from tieout.llm.urls import UrlRule, filter_urls, count_words
from tieout.sources.tables import table_path
from tieout.storage.scratch import frees_scratch
from tieout.storage.sizes import repartition_small_table

NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Folds held out from training for model evaluation, as (fold index, number of folds).
HELD_OUT_LABELS = (0, 5)
HELD_OUT_LANGUAGES = (2, 4)

DEFAULT_URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def find_embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group vectors linked by a cosine similarity of at least 0.95, marking each group's smallest id as ``kept``."""
    groups = near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))
    return groups.selectExpr(
        "vec_id",
        "n_links",
        "component_id",
        "vec_id = component_id AS kept",
        "audit_recall",
    )


@frees_scratch
def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matching item ids."""
    index = PositionalIndex.build(read_documents(spark, sf_dir))
    return measure_contamination(
        index, read_corpus_table(spark, sf_dir, "benchmark"), slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return near_duplicate_groups(read_documents(spark, sf_dir), width=3, similarity=0.9)


def classify_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether to keep each page by its URL, segmenting hostnames with a vocabulary built from the page text."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    vocabulary = count_words(
        pages.select(F.regexp_replace("html", "<[^<>]*+>", " ").alias("text"))
    )
    return filter_urls(pages, vocabulary, DEFAULT_URL_RULES).withColumn(
        "host_words", F.array_join("host_words", " ")
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, with 25% of the documents held out from training."""
    documents = read_documents(spark, sf_dir)
    prediction = train_language_model(documents).predict("text")
    predictions = documents.select(
        "doc_id",
        in_fold(*HELD_OUT_LANGUAGES).alias("held_out"),
        prediction.alias("guess"),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.family",
    )


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, with 20% of the labels held out from training."""
    documents = read_documents(spark, sf_dir)
    model = fit_quality_model(documents, read_training_labels(spark, sf_dir, "quality"))
    return _score_documents(documents, model.score("text"), QUALITY_THRESHOLD)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic, with 20% of the labels held out from training."""
    documents = read_documents(spark, sf_dir)
    model = fit_toxicity_model(documents, read_training_labels(spark, sf_dir, "toxic"))
    return _score_documents(documents, model.score("text"), TOXICITY_THRESHOLD)


def build_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by byte, token and row count."""
    return assign_shards(
        read_documents(spark, sf_dir), NUM_SHARDS, Encoder(spark).count("text")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def pack_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return the position of each chunk."""
    return build_packing_manifest(read_documents(spark, sf_dir))


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table_name))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_table(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )


def read_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, sf_dir, "labels")
    return labels.filter(~in_fold(*HELD_OUT_LABELS)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    return fit_language_model(documents.filter(~in_fold(*HELD_OUT_LANGUAGES)))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks = tokenize_into_pieces(documents, Encoder(documents.sparkSession))
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _score_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", in_fold(*HELD_OUT_LABELS).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
