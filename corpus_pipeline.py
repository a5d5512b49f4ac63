"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Every stage takes ``(spark, docs, sf_dir)``,
processes the full output of the previous stage, and is materialised as Parquet before the next one starts. All
stages except the last preserve their input columns, regardless of name. An empty corpus produces an empty result.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.corpus import is_in_fold, materialise_step
from matinee.llm.packing import pack
from matinee.llm.repeats import remove_repeats
from matinee.llm.sanitising import sanitise
from matinee.llm.simhash import drop_near_duplicates
from matinee.llm.tables import read_table, get_vocabulary_path
from matinee.llm.toxicity import drop_toxic, fit_toxicity
from matinee.session import build_session


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    char_count = F.coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return docs.withColumn("n_chars", char_count)


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic, keeping empty texts. A fifth of the labels is held out for validation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_in_fold(0, 5))
    return drop_toxic(docs, fit_toxicity(docs, train_labels), threshold=0.5)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group. Repeated rows and texts without words count as duplicates."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier. Keeps all rows and recomputes ``n_chars``."""
    return _recompute_char_counts(remove_repeats(docs, length=100))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and terms that could reveal them. Keeps all rows and recomputes ``n_chars``."""
    return _recompute_char_counts(sanitise(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 4,096-token sequences, one row per chunk. Null or empty text yields only the EOS token."""
    return pack(docs, get_vocabulary_path("word_bpe_49k.json"), end_id=2, capacity=4096)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each intermediate table is deleted as soon as the next one is written."""

    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        docs = (
            materialise_step(spark, partial(run_stages, upstream))
            if upstream
            else read_table(spark, sf_dir, "documents")
        )
        return stage(spark, docs, sf_dir)

    return materialise_step(spark, partial(run_stages, STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.target
    )
