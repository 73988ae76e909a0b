"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the more expensive stages. Deduplication runs
next, so that only source mixing controls how often a text is repeated. Every stage takes the
session, the previous stage's output and the input directory. All but the last preserve their input
columns; see the operators' docstrings for the handling of nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.batches import prepare_for_python
from skerry.llm.exact_dedup import drop_exact_duplicates
from skerry.llm.jobs import (
    SOURCE_WEIGHTS,
    fit_quality_classifier,
    resolve_tokenizer_path,
)
from skerry.llm.mixing import assign_cyclic_weights, mix_documents
from skerry.llm.packing.sequences import CAPACITY, pack
from skerry.llm.packing.tokens import tokenize_into_pieces
from skerry.llm.similarity.join import drop_near_duplicates
from skerry.llm.tables import read_table
from skerry.sources.outputs import Outputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression-based quality classifier. Keeps all rows if there are no usable labels."""
    return fit_quality_classifier(docs, sf_dir).keep_good(prepare_for_python(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (word 5-gram Jaccard similarity >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to meet its source's target word share. Drops documents with no words."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Returns token ids, checksum, sequence and offset per piece."""
    pieces = tokenize_into_pieces(
        prepare_for_python(docs), resolve_tokenizer_path(), CAPACITY
    ).withColumn("ids_crc32", F.crc32("token_ids"))
    return pack(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage is written under `output` and read back for the next.

    With `resume`, stages already committed by an interrupted run are skipped.
    """
    outputs = Outputs(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        resume = resume and bool(outputs.table(name).commits())
        docs = (
            outputs.table(name).read()
            if resume
            else outputs.publish(name, stage(spark, docs, sf_dir))
        )
    return docs
