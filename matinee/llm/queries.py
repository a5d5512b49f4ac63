"""Named queries taking ``(spark, data_dir)``. Each applies one operator to a full table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import bm25, bpe, neighbours
from matinee.llm.corpus import is_in_fold
from matinee.llm.identifiers import IDENTIFIER_KINDS
from matinee.llm.language_model import score_texts
from matinee.llm.packing import pack
from matinee.llm.quality import fit_quality, score_quality
from matinee.llm.repeats import find_repeats
from matinee.llm.sanitising import find_personal_data
from matinee.llm.simhash import near_duplicate_groups
from matinee.llm.tables import read_table, get_vocabulary_path
from matinee.llm.toxicity import fit_toxicity, score_toxicity

_QUERY_SAMPLE_INTERVAL = 20


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.7)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    tokens = bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), tokens), tokens
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the confirmed positives in 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.5)


def bm25_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 20th document, including self-matches."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(F.col("doc_id") % _QUERY_SAMPLE_INTERVAL == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return bm25.search(bm25.build_index(docs), queries, k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    segments = pack(
        docs, get_vocabulary_path("word_bpe_49k.json"), end_id=2, capacity=4096
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, a digest of its identifier spans, and all spans including risky terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th vector by inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.nearest(neighbours.build_index(vectors), queries, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier 100-byte substrings, and a digest of the remaining bytes."""
    return find_repeats(read_table(spark, data_dir, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    scored = score_texts(
        read_table(spark, data_dir, "documents"), training=~is_in_fold(0, 10), order=3
    )
    held_out = (~F.col("training")).alias("held_out")
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=3, distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
