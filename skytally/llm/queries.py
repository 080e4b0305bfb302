"""Queries that run each operator on the full tables of a data directory, reducing texts and ids to digests.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html), ``labels.parquet`` (doc_id, toxic) and ``benchmark.parquet`` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.decontamination import build_contamination_report
from skytally.llm.encoding import ID_TYPE
from skytally.llm.extraction import extract_main_text
from skytally.llm.frames import text_or_empty, utf8
from skytally.llm.lines import drop_repeated_lines
from skytally.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from skytally.llm.packing import pack_sequences
from skytally.llm.quality import build_quality_report
from skytally.llm.secret_scan import SECRET_FORMATS, find_secrets
from skytally.llm.sharding import assign_shards
from skytally.llm.substrings import remove_repeated_substrings
from skytally.llm.toxicity import fit_toxicity, score_toxicity
from skytally.sources.datasets import table_path

TOXIC_FROM = 0.3
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are held out of training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        _array_size("passages").alias("n_passages"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and pass/fail result, using ``source`` as the host."""
    return build_quality_report(read_corpus(spark, data_dir), host="source")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur at least twice and summarize the result for each document.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, whether or not they were removed.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_passage_words = F.aggregate(
        "repeated_passages.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return remove_repeated_substrings(
        read_corpus(spark, data_dir), min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_passage_words.alias("n_passage_words"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    docs = read_corpus(spark, data_dir).withColumn("text_crc32", F.crc32(utf8()))
    metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, n_shards=16).select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return packed_pieces(read_corpus(spark, data_dir)).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per packed piece, with its token ``ids`` and their checksum.

    `tokenizer_dir` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    sequences = pack_sequences(
        docs, tokenizer_file, END_OF_DOCUMENT, capacity=2048, by_word=True
    )
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    ids = F.substring("ids", byte_offset + 1, byte_length)
    checksum = F.crc32(ids).alias("ids_crc32")
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and summarize the result for each document.

    A long line shared by five or more documents is kept only in the one with the largest id.
    """
    deduped = drop_repeated_lines(
        read_corpus(spark, data_dir),
        min_chars=40,
        min_documents=5,
        largest_id_first=True,
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for known formats, plus a list of all spans.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [secret_format.kind for secret_format in SECRET_FORMATS]
    return find_secrets(read_corpus(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in known_kinds),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, matching on ten or more consecutive words."""
    report = build_contamination_report(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), 10
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
