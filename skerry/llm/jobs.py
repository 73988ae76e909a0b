"""Job entry points that run each corpus operator on the tables in the `source` directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm import boilerplate, exact_dedup, fingerprints, mixing, quality
from skerry.llm.batches import prepare_for_python
from skerry.llm.language_id import LanguageIdentifier
from skerry.llm.packing import sequences
from skerry.llm.packing.tokens import tokenize_into_pieces
from skerry.llm.pii.examples import generate_labelled_examples
from skerry.llm.pii.tagger import PATTERN_KINDS, PiiTagger, redact
from skerry.llm.similarity import join
from skerry.llm.tables import read_table
from skerry.llm.warc import WarcArchive
from skerry.runtime import materialize_as_parquet

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER = "word_bpe_49k.json"


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def resolve_tokenizer_path(tokenizer: str = TOKENIZER) -> str:
    """Return the tokenizer file path, resolving relative paths against `TOKENIZER_DIR` if it is set."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)


def document_fingerprints(
    spark: SparkSession, source: str, *, size: int = fingerprints.SIGNATURE_SIZE
) -> DataFrame:
    """Compute a fingerprint for each document from its Lempel-Ziv phrases."""
    docs = prepare_for_python(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id", fingerprints.fingerprint("text", size).alias("fingerprint")
    )


def _with_pii_spans(
    spark: SparkSession, source: str, examples: str | None
) -> DataFrame:
    docs = read_table(spark, source, "documents")
    tagger = PiiTagger.fit(
        spark.read.parquet(examples) if examples else generate_labelled_examples(docs)
    )
    return prepare_for_python(docs).withColumn("found", tagger.spans("text"))


def personal_data(
    spark: SparkSession, source: str, *, examples: str | None = None
) -> DataFrame:
    """Return the PII spans in each document, formatted as kind:start:end.

    The per-kind counts and `base_sha256` cover pattern matches only; `spans` also includes the
    `n_tagged` spans added by the tagger. `examples` is the path to a labelled Parquet training
    table. If it is omitted, training examples are generated from the documents.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.array_size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _with_pii_spans(spark, source, examples)
    return docs.withColumn(
        "base", F.filter("found", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        (F.array_size("found") - F.array_size("base")).cast("long").alias("n_tagged"),
    )


def redacted_documents(
    spark: SparkSession, source: str, *, examples: str | None = None
) -> DataFrame:
    """Replace the PII in each document with placeholders such as <email>."""
    docs = _with_pii_spans(spark, source, examples)
    redacted = docs.withColumn("text", redact("text", "found")).drop("found")
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and identify the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, source, "documents"))


def pages_without_boilerplate(
    spark: SparkSession,
    source: str,
    *,
    max_ratio: float = boilerplate.MAX_RATIO,
    min_pages: int = boilerplate.MIN_PAGES,
) -> DataFrame:
    """Extract each web page's text, removing lines that appear on more than `max_ratio` of its host's pages."""
    host = boilerplate.extract_host("url").alias("host")
    text = boilerplate.extract_visible_text("html").alias("text")
    texts = read_table(spark, source, "pages").select("page_id", host, text)
    return boilerplate.remove_boilerplate(
        materialize_as_parquet(texts), max_ratio, min_pages
    )


def fit_quality_classifier(
    docs: DataFrame, source: str
) -> quality.CompressionClassifier:
    """Fit a classifier on `docs` using the labels in `source`, holding out one of five folds for testing."""
    labels = read_table(docs.sparkSession, source, "labels")
    return quality.CompressionClassifier.fit(docs, labels.filter(~_in_fold(5, 0)))


def quality_scores(
    spark: SparkSession, source: str, *, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Predict the probability that each document is high quality. `held_out` labels are excluded from training."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    score = fit_quality_classifier(docs, source).score("text")
    scored = prepare_for_python(docs).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def source_mix(
    spark: SparkSession,
    source: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_copies: int = mixing.MAX_COPIES,
) -> DataFrame:
    """Compute each document's sampled word count, assigning `weights` round-robin to sources sorted by name."""
    docs = read_table(spark, source, "documents")
    return mixing.mix_rates(
        docs,
        mixing.assign_cyclic_weights(docs, weights),
        share=share,
        max_copies=max_copies,
    )


def packed_pieces(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = TOKENIZER,
    capacity: int = sequences.CAPACITY,
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    docs = prepare_for_python(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(tokenizer), capacity)
    return sequences.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def training_sequences(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = TOKENIZER,
    capacity: int = sequences.CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences of token ids."""
    docs = prepare_for_python(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return sequences.assemble_sequences(
        sequences.pack(
            tokenize_into_pieces(docs, resolve_tokenizer_path(tokenizer), capacity),
            capacity,
        )
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One of four folds, flagged `held_out`, is excluded from training.

    `rejected` flags texts that are a poor fit even for the most likely language.
    """
    docs = prepare_for_python(
        read_table(spark, source, "documents").select("doc_id", "lang", "text")
    )
    prediction = LanguageIdentifier.fit(docs.filter(~_in_fold(4, 2))).identify("text")
    return docs.withColumn("verdict", prediction).select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        F.col("verdict.language").alias("lang_pred"),
        F.col("verdict.confidence").alias("score"),
        "verdict.cross_entropy",
        "verdict.rejected",
    )


def near_copies(
    spark: SparkSession,
    source: str,
    *,
    words: int = join.WORDS,
    threshold: float = join.THRESHOLD,
    recall: float = join.RECALL,
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links to other documents."""
    return join.jaccard_classes(
        read_table(spark, source, "documents"),
        words=words,
        threshold=threshold,
        recall=recall,
    )


def archived_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all web pages to an indexed WARC archive, then read it back and return the record metadata."""
    archive = WarcArchive(spark, output)
    archive.write(
        read_table(spark, source, "pages"), min_revisit_bytes=min_revisit_bytes
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
