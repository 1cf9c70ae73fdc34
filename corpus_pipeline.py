"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables. Models
are trained on the labelled documents in that directory; all other decisions are based on the input ``docs``.
Every stage except the last returns the retained rows with all their columns.

Edge cases do not fail a stage. Null and empty texts pass the toxicity and contamination filters but fail the quality
filter. Duplicate rows get the same result, and deduplication keeps one. A row with a null id is filtered on its text
but is never treated as a duplicate. Empty input produces empty output.

``python corpus_pipeline.py TABLES OUTPUT`` builds the training sequences, resuming an interrupted run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorpulse.cluster import ScratchTable, build_session
from doorpulse.llm import queries
from doorpulse.llm.decontamination import drop_contaminated
from doorpulse.llm.packing import assemble_sequences
from doorpulse.llm.quality import drop_low_quality
from doorpulse.llm.simhash import drop_near_duplicates
from doorpulse.llm.tables import read_corpus, read_table
from doorpulse.llm.toxicity import drop_toxic
from doorpulse.sources.versions import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with significantly toxic passages."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-ranked documents, using the labels to estimate how many are low quality."""
    return drop_low_quality(
        docs,
        queries.train_quality_ranker(spark, sf_dir),
        queries.read_quality_labels(spark, sf_dir),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece a position in a training sequence."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed pieces of the retained documents.

    Each stage's Parquet output is deleted once the next is written, so scratch storage holds at most two outputs.
    """
    (_, first_stage), *remaining_stages = STAGES
    table = ScratchTable(
        first_stage(spark, read_corpus(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        table.replace(stage(spark, table.rows, sf_dir))
    return table.rows


def assemble(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Concatenate the packed pieces into one row of token ids per training sequence."""
    return assemble_sequences(pieces, queries.SEQUENCE_TOKENS)


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Publish each stage's output and the final ``sequences`` under ``folder``, and return them by name.

    Output published by a previous run is reused, while interrupted stages are rerun.
    An output folder is therefore tied to one snapshot of the input tables: use a new one when they change.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    results = {}
    for name, stage in [*STAGES, ("sequences", assemble)]:
        output = VersionedFolder(spark, f"{folder}/{name}")
        if not output.exists():
            output.replace({"rows": stage(spark, docs, sf_dir)})
        docs = results[name] = output.read("rows")
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training sequences and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; give the same one again to resume",
    )
    args = parser.parse_args(argv)
    for name, df in run_pipeline(
        build_session("corpus-pipeline"), args.tables, args.output
    ).items():
        print(f"{name}\t{df.count()}")


if __name__ == "__main__":
    main()
