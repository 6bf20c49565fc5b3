"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Labels
and benchmark data are read from ``sf_dir``. All stages except the last return documents. Null text
is treated as empty, extra columns are passed through, and empty input produces no chunks; see the
operators for details. When run as a script, this module writes the assembled sequences.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbline.distributed.scratch import spill
from curbline.llm.decontamination import drop_contaminated
from curbline.llm.line_dedup import drop_duplicate_lines
from curbline.llm.packing import assemble_sequences, pack_documents
from curbline.llm.queries import (
    add_checksums,
    read_table,
    train_toxicity_model,
    load_word_encoder,
)
from curbline.llm.simhash import drop_near_duplicates
from curbline.llm.toxicity import drop_toxic
from curbline.session import build_session
from curbline.sources.parquet import publish


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data. No-op without labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document, and recompute ``n_chars``.

    No rows are dropped. The next stage treats documents left empty as duplicates of each other.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash group, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, each with its token ids and its position in a sequence."""
    return add_checksums(pack_documents(docs, load_word_encoder()), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each as Parquet, and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to write the sequences to")
    args = parser.parse_args()
    publish(assemble_sequences(run(build_session(), args.data)), args.output)
