"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves the input columns and passes extra columns through
unchanged, regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.decontamination import drop_contaminated
from skytally.llm.frames import stored_alone
from skytally.llm.lines import drop_repeated_lines
from skytally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from skytally.llm.quality import WORD, drop_low_quality
from skytally.llm.queries import packed_pieces, read_corpus


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or from low-quality sources."""
    return drop_low_quality(docs, host="source")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping them only in the one with the largest id.

    Modified documents get an updated ``n_chars`` and are dropped if no words remain. Documents with no lines
    removed are unchanged, even if null or empty.
    """
    metadata = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("document")
    )
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", metadata), 40, 5, largest_id_first=True
    )
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("text")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(WORD))
        .select(document.alias("document"))
        .select("document.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping one row with the smallest id per cluster.

    Documents with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop only the documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, returning one row per chunk with its ids.

    Null text is encoded as a single end token.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage writes Parquet to shared storage. The next stage reads it, and it is deleted once that stage has
    written its own output.
    """

    @stored_alone
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_corpus(spark, sf_dir), STAGES)
