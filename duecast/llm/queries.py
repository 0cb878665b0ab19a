"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding, label). Each query
returns one row per document, conversation, word or vector. Long output values are reported as hash digests.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from duecast.llm.conversations import audit_conversations
from duecast.llm.decontamination import flag_contamination
from duecast.llm.exact_copies import find_exact_duplicate_groups
from duecast.llm.markov import fit_randomness_model_from_corpus
from duecast.llm.mixing import compute_copy_counts
from duecast.llm.near_copies import find_near_duplicate_groups
from duecast.llm.near_vectors import find_near_duplicate_vector_groups
from duecast.llm.quality import fit_quality, score_quality
from duecast.llm.secrets import (
    RANDOM_KIND,
    SECRET_PATTERNS,
    SecretScanner,
    find_secrets,
)
from duecast.llm.sharding import assign_shards, link_identical_texts
from duecast.llm.sketches import Resemblance
from duecast.llm.spelling import group_spelling_variants, extract_word_occurrences
from duecast.llm.substrings import remove_repeated_words
from duecast.llm.suffix_array import remove_repeated_bytes
from duecast.llm.toxicity import fit_toxicity, score_toxicity


class LabelTarget(NamedTuple):
    """A target column in ``labels``, and the fold of documents held out from training."""

    column: str
    n_folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.n_folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, sf_dir: str) -> DataFrame:
        labels = read_table(spark, sf_dir, "labels").where(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", "predicted"
        )


QUALITY_TARGET = LabelTarget("quality", n_folds=5, held_out_fold=0)
TOXICITY_TARGET = LabelTarget("toxic", n_folds=4, held_out_fold=2)


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored_size() -> Column:
    """Return the size of the text in bytes, plus one terminator byte."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts by kind and a digest of the regex matches.

    Regex spans cover the full match, so an assignment's span runs from the key name to the end of the value.
    """

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_table(spark, sf_dir)
    return find_secrets(
        docs, SecretScanner(fit_randomness_model_from_corpus(docs), whole_matches=True)
    ).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    flagged_df = flag_contamination(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "coverage", "reparameterised"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document, with its source's size and target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return compute_copy_counts(read_table(spark, sf_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of four folds held out."""
    docs = read_table(spark, sf_dir)
    return TOXICITY_TARGET.report(
        score_toxicity(
            docs, fit_toxicity(docs, TOXICITY_TARGET.training_labels(spark, sf_dir))
        )
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and identify the one to keep in each group."""
    return find_exact_duplicate_groups(read_table(spark, sf_dir))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, returning counts and a digest of the remainder."""
    return remove_repeated_bytes(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, keeping identical texts in the same shard."""
    docs = read_table(spark, sf_dir)
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    manifest = docs.select(
        "doc_id", stored_size().alias("size"), checksum, lit("rows").alias("law")
    )
    # Shard assignment depends on the whole corpus, so a row's shard after adding one more shard is unknown.
    return assign_shards(manifest, link_identical_texts(docs)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    docs = read_table(spark, sf_dir)
    return QUALITY_TARGET.report(
        score_quality(
            docs, fit_quality(docs, QUALITY_TARGET.training_labels(spark, sf_dir))
        )
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs whose four-word shingle sets are at least 80% similar."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir), Resemblance(shingle_words=4)
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in earlier documents, returning counts and a digest of the remainder."""
    deduplicated_df = remove_repeated_words(read_table(spark, sf_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def conversation_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each conversation's errors, the minimum-cost edits that make it well-formed, and a digest of the result."""
    return audit_conversations(read_table(spark, sf_dir, "conversations"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each long, frequent word in the documents to its dominant spelling."""
    return group_spelling_variants(extract_word_occurrences(read_table(spark, sf_dir)))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vector_groups(read_table(spark, sf_dir, "embeddings"))
