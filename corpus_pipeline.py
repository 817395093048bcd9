"""From raw documents to a training corpus, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents again; the
result of each is written to Parquet and read back, so a stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarpit.llm.decontaminate import without_contaminated
from tarpit.llm.language import in_known_language
from tarpit.llm.line_runs import new_lines_only
from tarpit.llm.mixture import mix
from tarpit.llm.near_text import one_of_each_group
from tarpit.llm.tables import new_run, stored
from tarpit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in none of the labelled languages."""
    return in_known_language(docs)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts runs of lines that an earlier document already had."""
    return new_lines_only(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents until sources have their target weights."""
    return mix(docs)


STAGES = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("distinct_texts", distinct_texts),
    ("clean_of_benchmarks", clean_of_benchmarks),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = new_run(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
