"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data folder. All
stages except the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import jaccard, mixing, packing, quality, queries, secret_scans
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.tokens import resolve_tokenizer_path
from cohortcast.workspace import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules fitted on the labels in `sf_dir`."""
    return quality.drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for redacted documents."""
    scanned_df = secret_scans.ScanLedger(
        spark, create_scratch_folder(spark).path
    ).with_spans(docs.select("text", F.struct("*").dropFields("text").alias("others")))
    redacted_df = scanned_df.withColumn(
        "text", secret_scans.redact_spans(F.col("text"), F.col("spans"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updated_df = redacted_df.withColumn(
        "others", F.col("others").withField("n_chars", n_chars)
    )
    return updated_df.select("text", "others.*").select(
        *[f"`{name}`" for name in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ID."""
    weights_df = mixing.cycling_weights(docs, queries.SOURCE_WEIGHTS)
    plan_df = mixing.plan_mix(docs, weights_df, queries.MIX_BUDGET, queries.MAX_EPOCHS)
    return mixing.apply_mix(docs, plan_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's `ids`, `sequence_id` and `offset`."""
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack(
        packing.tokenize_and_split(docs, tokenizer_path, queries.PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on `documents` in `sf_dir`, materializing intermediate results."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        # Packing materializes its chunks, so its result stays valid after scratch cleanup.
        return final_stage(spark, docs, sf_dir)
