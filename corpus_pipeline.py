"""Preprocess raw documents into packed training sequences.

The pipeline filters out toxic documents, removes near-duplicates, and drops documents that overlap
a benchmark. It then redacts secrets, tokenizes the text and packs it into sequences. Each stage
reads the previous stage's output, which is materialized as Parquet before the stage starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table, read_training_labels
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.packing import assemble_sequences, pack_documents, with_checksums
from tillhouse.llm.queries import SEQUENCE_END_ID
from tillhouse.llm.secret_scan import fit_tagger, redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.session import build_session, new_scratch_path, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each SimHash cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word window from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, without dropping any documents."""
    return redact_secrets(docs, fit_tagger(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning the sequence pieces with their token IDs."""
    return with_checksums(pack_documents(docs, SEQUENCE_END_ID))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(stage_path := new_scratch_path(spark, name))
        docs = spark.read.schema(stage_df.schema).parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="a new folder for the training sequences, as Parquet"
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.corpus), SEQUENCE_END_ID
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
