"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the ``documents`` schema. See each stage's underlying
operator for how it handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.llm import boilerplate, language, mixing, packing, simhash
from fairday.llm.frames import configure_arrow_batch_size
from fairday.llm.queries import SOURCE_WEIGHT_CYCLE
from fairday.session import build_session, new_run_folder
from fairday.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects."""
    configure_arrow_batch_size(spark)
    return language.drop_rejected(docs, language.train_identifier(docs))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    cleaned_df = boilerplate.drop_boilerplate(docs, with_counts=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per padded sequence of token ids, with the ``doc_ids`` and positions of its segments."""
    configure_arrow_batch_size(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's result is written as Parquet under ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a new directory on the cluster's shared storage.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of every stage")
    options = parser.parse_args()
    sequences_df = run(build_session(), options.tables, options.output)
    print(f"{sequences_df.count()} sequences in {options.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
