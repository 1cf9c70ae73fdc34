"""Corpus queries with production settings. Each takes ``(spark, sf_dir)`` and runs an operator over a full table."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import new_scratch_path, ensure_min_partitions
from doorpulse.llm import (
    backoff,
    decontamination,
    neighbours,
    packing,
    quality,
    simhash,
    toxicity,
    urls,
    warc,
    wrappers,
)
from doorpulse.llm.tables import (
    is_held_out,
    read_corpus,
    read_table,
    get_training_labels,
)
from doorpulse.sources.filesystem import HadoopPath

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_EVERY = 100
# Each rule is (verdict, host, path).
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the held-out set."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return toxicity.fit_toxicity(read_corpus(spark, sf_dir, "documents"), labels)


def read_quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return get_training_labels(read_table(spark, sf_dir, "labels"), "quality")


def train_quality_ranker(spark: SparkSession, sf_dir: str) -> quality.Ranker:
    """Train the quality ranker on the corpus labels, excluding the held-out set."""
    preferences = quality.build_preference_pairs(read_quality_labels(spark, sf_dir))
    return quality.fit_ranker(read_corpus(spark, sf_dir, "documents"), preferences)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids and their CRC32 checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(docs, tokenizer_file, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _with_prediction(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    scores = toxicity.score_toxicity(
        read_corpus(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return _with_prediction(scores, 0.5, "p_value", "passages")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = read_corpus(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.build_contamination_report(docs, benchmark)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_corpus(spark, sf_dir, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model built from all other documents."""
    return backoff.compute_backoff_scores(read_corpus(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching all embeddings."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.find_nearest_neighbours(
        queries, ensure_min_partitions(embeddings)
    ).withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_corpus(spark, sf_dir, "documents")
    scores = quality.score_quality(
        docs, train_quality_ranker(spark, sf_dir), read_quality_labels(spark, sf_dir)
    )
    return _with_prediction(scores, quality.PASS_SCORE, "strength")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    return urls.apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts = wrappers.extract_main_text(read_corpus(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and return metadata for each record read via the index."""
    scratch_dir = new_scratch_path(spark)
    streams = warc.write_archives(
        read_corpus(spark, sf_dir, "pages"), f"{scratch_dir}/streams", datetime.now(UTC)
    )
    HadoopPath(spark, scratch_dir).remove_at_exit()
    first_error = (
        warc.normalise_archives(streams, f"{scratch_dir}/seekable")
        .filter("problem IS NOT NULL")
        .first()
    )
    if first_error:
        raise OSError(f"{first_error.source}: {first_error.problem}")
    records = warc.read_records(warc.read_index(spark, f"{scratch_dir}/seekable"))
    digest = F.coalesce(F.sha1("payload"), "digest").alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )
