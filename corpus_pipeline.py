"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages but the
last preserve the columns of `docs`, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wattweave.llm.exact_dedup import drop_exact_duplicates
from wattweave.llm.language_id import fit_language_id_model, filter_by_language
from wattweave.llm.mixing import apply_mix, plan_mix
from wattweave.llm.near_dedup import drop_near_duplicates
from wattweave.llm.queries import cyclic_weights, packing_manifest, read_table
from wattweave.sources.scratch import stage

# Set below 0.5 to retain documents that contain long quotes in a second known language.
MIN_LANGUAGE_SCORE = 0.4


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be in any of the languages present in the `lang` column of `docs`.

    Unlabelled rows can pass the filter. Rows whose text is null or contains no letters are dropped.
    """
    return filter_by_language(docs, fit_language_id_model(docs), MIN_LANGUAGE_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster.

    Documents are linked if their five-word shingles have at least 80% Jaccard similarity. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to 150% of its word count, with source weights cycling through 5, 2 and 1.

    The null source sorts last. Each document is sampled at most twice, with repeats returned as identical rows.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs)), whole_plan=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Return one row per document piece."""
    return packing_manifest(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in PIPELINE_STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
