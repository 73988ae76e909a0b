"""Preprocessing of raw scripts and prompts into vocabularies, encoded text and training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.arithmetic import integer_divide
from skerry.functions.chance import random_key
from skerry.functions.tokens import (
    BATCH_SIZE,
    CHAR_WINDOW,
    WORD_WINDOW,
    split_characters,
    detokenized,
    flatten_lines,
    last_characters,
    last_tokens,
    prompt_tokens,
    tokenize_script,
)
from skerry.operators import corpus
from skerry.operators.ordering import with_shuffled_position
from skerry.operators.spelling import nearest_tokens, repaired_prompts
from skerry.runtime import materialize, spread
from skerry.sources.outputs import Outputs
from skerry.sources.tables import read_table


def corpus_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each script's single-line text and its total and distinct character and word counts."""
    words = F.split("flat_text", " ")
    return (
        spread(read_table(spark, source, "play_scripts"))
        .withColumn("flat_text", flatten_lines(F.col("text")))
        .select(
            "script_id",
            F.length("text").cast("long").alias("chars"),
            F.array_size(F.array_distinct(split_characters("text")))
            .cast("long")
            .alias("distinct_chars"),
            "flat_text",
            F.array_size(words).cast("long").alias("words"),
            F.array_size(F.array_distinct(words)).cast("long").alias("distinct_words"),
        )
    )


def char_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Assign an ID to each distinct character in the corpus and flag the letters."""
    vocabulary = corpus.vocabulary(
        corpus.char_pieces(read_table(spark, source, "play_scripts"))
    )
    return vocabulary.withColumn("is_letter", F.col("token").rlike(r"\p{L}"))


def word_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Assign an ID to each distinct token in the corpus, including punctuation and line breaks."""
    return corpus.vocabulary(
        corpus.word_pieces(read_table(spark, source, "play_scripts"))
    )


def word_encoding(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Encode each script as word IDs, then decode them to show that the round trip is lossless.

    Writes the `encoded_scripts` and `vocabulary` tables.
    """
    outputs = Outputs(spark, output)
    chunks = materialize(corpus.word_pieces(read_table(spark, source, "play_scripts")))
    codebook = corpus.Codebook(outputs.publish("vocabulary", corpus.vocabulary(chunks)))
    round_trip = codebook.decode(
        codebook.encode(chunks).withColumn("token_ids", F.col("tokens"))
    )
    scripts = corpus.whole_scripts(round_trip, "token_ids", "tokens").select(
        "script_id",
        F.size("token_ids").cast("long").alias("tokens"),
        "token_ids",
        F.array_join("tokens", " ").alias("decoded"),
    )
    return outputs.publish("encoded_scripts", scripts)


def char_windows(
    spark: SparkSession, source: str, *, length: int = CHAR_WINDOW
) -> DataFrame:
    """Build character model examples: sliding windows of `length` IDs, each with the next ID.

    A line break is prepended to each script, so the first window represents the start of a text.
    """
    scripts = read_table(spark, source, "play_scripts")
    chunks = corpus.encoded_chars(
        corpus.text_pieces(scripts, length), corpus.alphabet_of(scripts)
    )
    return corpus.windows(chunks, length)


def word_windows(
    spark: SparkSession, source: str, *, length: int = WORD_WINDOW
) -> DataFrame:
    """Build word model examples: sliding windows of `length` IDs, each with the next ID."""
    chunks = materialize(
        corpus.word_pieces(read_table(spark, source, "play_scripts"), length)
    )
    return corpus.windows(
        corpus.Codebook(corpus.vocabulary(chunks)).encode(chunks), length
    )


def epoch_batches(
    spark: SparkSession,
    source: str,
    *,
    epochs: int = 5,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Reshuffle the character windows for each epoch and split them into batches."""
    scripts = read_table(spark, source, "play_scripts")
    (total_chars,) = scripts.agg(F.sum(F.length("text"))).first()
    targets = (
        corpus.each_token(corpus.char_pieces(scripts))
        .filter(F.col("pos") >= CHAR_WINDOW - 1)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .select("epoch", "script_id", "pos", F.col("token").alias("target"))
    )
    shuffle_key = random_key(seed, "epoch", "epoch", "script_id", "pos")
    shuffled = with_shuffled_position(
        targets,
        shuffle_key,
        ["script_id", "pos"],
        total_chars or 0,
        deck=F.col("epoch") - 1,
        decks=epochs,
    )
    return shuffled.select(
        *targets.columns,
        integer_divide("position", batch_size).alias("batch_no"),
        (F.col("position") % batch_size).cast("int").alias("slot"),
    )


def detokenize(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize and detokenize each script, flagging whether the result matches the original."""
    restored = detokenized(F.array_join(tokenize_script(F.col("text")), " "))
    return (
        spread(
            read_table(spark, source, "play_scripts").filter(F.col("text").isNotNull())
        )
        .withColumn("restored", restored)
        .select(
            "script_id",
            "restored",
            (F.col("restored") == F.col("text")).alias("unchanged"),
        )
    )


def prompt_padding(spark: SparkSession, source: str) -> DataFrame:
    """Pad or truncate each prompt to the fixed input lengths of the word and character models."""
    return (
        read_table(spark, source, "prompts")
        .withColumn("words", prompt_tokens(F.col("text")))
        .select(
            "prompt_id",
            F.array_size("words").alias("tokens"),
            last_tokens(F.col("words")).alias("last_words"),
            last_characters(F.col("text")).alias("last_chars"),
        )
    )


def _count_script_tokens(spark: SparkSession, source: str) -> DataFrame:
    return corpus.token_counts(
        corpus.word_pieces(read_table(spark, source, "play_scripts"))
    )


def unknown_words_nearest(spark: SparkSession, source: str) -> DataFrame:
    """Match each out-of-vocabulary prompt word to its nearest corpus token by edit distance."""
    prompt_word_counts = materialize(
        read_table(spark, source, "prompts")
        .select(F.explode(prompt_tokens(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    return prompt_word_counts.join(
        nearest_tokens(prompt_word_counts, _count_script_tokens(spark, source)), "word"
    )


def prompt_repair(spark: SparkSession, source: str) -> DataFrame:
    """Convert each prompt to ten in-vocabulary tokens, replacing any unknown ones."""
    return repaired_prompts(
        read_table(spark, source, "prompts"), _count_script_tokens(spark, source)
    )
