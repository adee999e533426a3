"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import (
    jaccard,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    secret_scans,
    token_files,
    urls,
)
from cohortcast.llm.tokens import resolve_tokenizer_path
from cohortcast.workspace import create_scratch_folder

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id among its near duplicates."""
    return jaccard.near_duplicate_groups(_read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are repeated from an earlier document."""
    return passages.find_passages(_read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        _read_table(spark, data_dir, "documents"), tokenizer_path, PACKING_END_ID
    )
    return packing.pack(_with_checksum(chunks))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its raw URL and report the matching rule."""
    classified = urls.classify_urls(
        _read_table(spark, data_dir, "pages"), URL_RULES, bare_hosts=False
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mix 1.5 times the corpus size."""
    documents = _read_table(spark, data_dir, "documents")
    weights = mixing.cycling_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, MIX_BUDGET, MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 20,
    k: int = 20,
    relaxation: float = 2.0,
) -> DataFrame:
    """Find the top `k` vectors by inner product for each id divisible by `query_every`."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.where(F.col("vec_id") % query_every == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), query_vectors, k, relaxation
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files for all documents, then read back each one's position and checksum."""
    output_dir = create_scratch_folder(spark).path
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    documents = _read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, output_dir, tokenizer_path, FILE_END_ID)
    return _with_checksum(token_files.read_token_files(spark, output_dir))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Reuse `ledger_path` to skip completed scans."""
    ledger_path = ledger_path or create_scratch_folder(spark).path
    ledger = secret_scans.ScanLedger(spark, ledger_path, secret_scans.REPORT_RULES)
    findings = ledger.with_spans(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes rules calibrated on `labels`."""
    evaluated = quality.evaluate_quality(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "labels"),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
