"""From raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All but the last stage preserve the input schema, regardless of column names. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast.llm.decontamination import drop_contaminated
from duecast.llm.mixing import mix_sources
from duecast.llm.near_copies import drop_near_duplicates
from duecast.llm.quality import drop_low_quality, fit_quality
from duecast.llm.queries import QUALITY_TARGET, read_table, stored_size
from duecast.llm.sharding import assign_shards, link_identical_texts, write_shards
from duecast.session import build_session
from duecast.sources.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled ones. Keep all if there are no labels.

    Rows are scored on text only, and null text is treated as empty. Every passage of a long text affects its score.
    """
    return drop_low_quality(
        docs, fit_quality(docs, QUALITY_TARGET.training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity of five-word shingles.

    Rows with no id or no words are kept. Rows that share an id are kept or dropped together. Long texts are compared
    in full.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Each row is checked independently of its id. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies of a document keep the original id.

    A null source forms its own group, null text counts as zero words, and duplicate rows are counted individually.
    Texts are never truncated.
    """
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns for 16 shards balanced by byte size, co-locating identical texts.

    Every row gets a unique slot, and null text counts as one byte. A text is never split across shards.
    """
    return assign_shards(docs, link_identical_texts(docs), stored_size())


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
