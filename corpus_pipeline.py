"""Corpus pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, data_dir)``, and all but the last preserve every column of ``docs``.
Null and empty texts fail the quality rules. Rows without a ``doc_id`` are dropped. Rows sharing a ``doc_id`` are
treated as one document until the mixing stage intentionally upsamples. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.llm.corpus import block_sized_batches, drop_documents, read_corpus_table
from tenderloom.llm.decontamination import flag_contaminated
from tenderloom.llm.mixing import apply_mix
from tenderloom.llm.near_duplicates import cluster_near_duplicates
from tenderloom.llm.quality import evaluate_quality
from tenderloom.llm.queries import production_mix, production_tokens
from tenderloom.session import build_session
from tenderloom.storage import new_scratch_path, scratch_scope, store


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's perplexity bands."""
    with block_sized_batches(spark):
        return drop_documents(docs, evaluate_quality(docs).filter(~F.col("kept")))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster."""
    with block_sized_batches(spark):
        return drop_documents(
            docs, cluster_near_duplicates(docs).filter("is_duplicate")
        )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    with block_sized_batches(spark):
        flags_df = flag_contaminated(
            docs, read_corpus_table(spark, data_dir, "benchmark")
        )
    return drop_documents(docs, flags_df.filter("contaminated"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, data_dir: str, schedule: str | None = None
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ``doc_id``.

    If ``schedule`` is given, write the sampling order to a new table at that path.
    """
    with block_sized_batches(spark):
        mix = production_mix(docs)
    if schedule:
        mix.copies.write.parquet(schedule)
    return apply_mix(docs, mix)


def write_token_files(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each written document's position, length and checksum."""
    return production_tokens(docs, output)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing intermediate results as Parquet.

    The token files are sorted by ``doc_id``. To train on the mix, read them in the order given by ``slot`` and
    ``offset`` in the ``schedule`` table written alongside them.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    schedule_path = new_scratch_path(spark, "schedule")
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        stage_path = new_scratch_path(spark, name)
        kwargs = {"schedule": schedule_path} if stage is mix_sources else {}
        with scratch_scope(spark):
            docs = store(stage(spark, docs, data_dir, **kwargs), stage_path)
    manifest_df = write_stage(
        spark, docs, data_dir, output := output or new_scratch_path(spark, "tokens")
    )
    spark.read.parquet(schedule_path).orderBy("slot", "offset").write.parquet(
        f"{output}/schedule"
    )
    return manifest_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    options = parser.parse_args()
    written = run(build_session(), options.tables, options.output)
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
