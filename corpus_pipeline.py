"""Corpus preprocessing pipeline: convert raw documents into packed training sequences.

Each stage takes the output of the previous stage and the data directory containing ``labels`` and
``benchmark``. The four filter stages preserve the input schema and do not modify the rows they keep. The first
stage drops documents whose text is null, empty or has no letters. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import jobs
from tieout.llm.decontamination import PositionalIndex, benchmark_windows
from tieout.llm.frames import use_small_batches, exclude_ids
from tieout.llm.jaccard import near_duplicate_groups
from tieout.llm.quality import fit_quality_model
from tieout.storage.scratch import frees_scratch

# Text with no letters scores 0; text that is ambiguous between two languages scores about 0.5.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in the corpus."""
    use_small_batches(spark)
    return docs.filter(
        jobs.train_language_model(docs).predict("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no training labels."""
    use_small_batches(spark)
    model = fit_quality_model(docs, jobs.read_training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return exclude_ids(
        docs,
        near_duplicate_groups(docs).filter(F.col("doc_id") != F.col("component_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    windows = benchmark_windows(jobs.read_corpus_table(spark, sf_dir, "benchmark"))

    @frees_scratch
    def find_contaminated_ids() -> DataFrame:
        return PositionalIndex.build(docs).search(windows).select("doc_id").distinct()

    return exclude_ids(docs, find_contaminated_ids())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return docs
