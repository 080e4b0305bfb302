"""Test the queries on a realistic corpus using brute-force references, round trips and held-out labels."""

import html
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from skytally.llm import queries
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import generate_text, read_rows, tokenizer_file


def collect_leading_columns(df, schema):
    """Assert that the leading columns match `schema` and return their values as one tuple per row."""
    expected_dtypes = [tuple(column.split()) for column in schema.split(",")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return [tuple(row[: len(expected_dtypes)]) for row in df.collect()]


def test_toxicity_is_accurate_on_held_out_labels(spark, large_data):
    rows = collect_leading_columns(
        queries.toxicity(spark, large_data),
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    labels = dict(read_rows(large_data, "labels", ("doc_id", "toxic")))
    assert sorted(row[0] for row in rows) == sorted(
        doc_id for doc_id, _ in read_rows(large_data)
    )
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        if held_out:
            confusion_matrix[labels.get(doc_id), predicted] += 1
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    ), confusion_matrix


def test_html_extraction_returns_article_text_for_each_page(spark, medium_data):
    def extract_article(page):
        match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", match[1] if match else "")
        )
        return "\n".join(filter(None, blocks))

    schema = "page_id bigint, url string, text string, n_chars bigint"
    rows = collect_leading_columns(queries.html_extraction(spark, medium_data), schema)
    pages = read_rows(medium_data, "pages", ("page_id", "url", "html"))
    assert_same_rows(
        rows,
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )


def test_quality_rules_match_brute_force(spark, medium_data):
    schema = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean"""
    expected_counts = [
        (doc_id, *brute_force.quality_counts(text))
        for doc_id, text in read_rows(medium_data)
    ]
    rows = collect_leading_columns(queries.quality_rules(spark, medium_data), schema)
    assert_same_rows(rows, [(*row, not row[-1]) for row in expected_counts])


def test_substring_dedup_matches_brute_force(spark, medium_data):
    expected = []
    for doc_id, spans, kept_bytes in brute_force.without_repeated_substrings(
        read_rows(medium_data), 400
    ):
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes),
            )
        )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert any(row[3] > 1 for row in expected)
    assert_same_rows(
        collect_leading_columns(queries.substring_dedup(spark, medium_data), schema),
        expected,
    )


def test_substring_dedup_counts_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    passages = [
        generate_text(1, 51),
        generate_text(1, 51),
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 200),
    ]
    texts = [f"{n} {passage} {n}" for n, passage in enumerate(passages)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = (
        queries.substring_dedup(spark, str(tmp_path))
        .select("doc_id", "n_removed", "n_passage_words")
        .collect()
    )
    assert_same_rows(
        map(tuple, rows), [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    )


def test_sharding_balances_bytes_and_assigns_consecutive_slots(spark, medium_data):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = collect_leading_columns(queries.sharding(spark, medium_data), schema)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(medium_data)]
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts],
    )
    target_size = sum(row[1] for row in rows) / 16
    max_doc_size = max(row[1] for row in rows)
    for shard in range(16):
        shard_rows = [row for row in rows if row[4] == shard]
        assert sorted(row[5] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[1] for row in shard_rows) - target_size) <= max(
            max_doc_size, 0.002 * target_size
        )


def test_packing_includes_every_token_once_with_little_padding(spark, medium_data):
    schema = """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint"""
    docs = read_rows(medium_data)
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        [t or "" for _, t in docs], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for (doc_id, _), encoding in zip(docs, encodings)
    }
    rows = collect_leading_columns(queries.packing(spark, medium_data), schema)

    doc_offsets = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(rows):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert length > 0 and checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length]
        )
        doc_offsets[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        rows, key=lambda row: row[-2:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) >= 0.98 * 2048 * len(sequence_lengths)


def test_near_dedup_matches_brute_force(spark, medium_data):
    expected = brute_force.near_duplicate_classes(read_rows(medium_data), 2)
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    assert not all(row[3] for row in expected)
    assert_same_rows(
        collect_leading_columns(queries.near_dedup(spark, medium_data), schema),
        expected,
    )


def test_line_dedup_matches_brute_force(spark, medium_data):
    cleaned_docs = list(
        brute_force.remove_repeated_lines(read_rows(medium_data), 40, 5, max)
    )
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    assert any(row[2] for row in cleaned_docs)
    rows = collect_leading_columns(queries.line_dedup(spark, medium_data), schema)
    assert_same_rows(rows, [(*row[:3], sha256(row[3])) for row in cleaned_docs])


def test_secret_scan_matches_brute_force(spark, medium_data):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    rows = {
        row[0]: row
        for row in collect_leading_columns(
            queries.secret_scan(spark, medium_data), schema
        )
    }
    docs = read_rows(medium_data)
    assert len(rows) == len(docs) and any("entropy" in row[5] for row in rows.values())
    for doc_id, text in docs:
        spans = brute_force.find_secrets_by_pattern(text, whole_matches=True)
        kind_counts = Counter(span[0] for span in spans)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert rows[doc_id][1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(",".join(formatted_spans)),
        )
        assert [
            span
            for span in rows[doc_id][5].split(",")
            if span and "entropy" not in span
        ] == formatted_spans


def test_decontamination_matches_brute_force(spark, medium_data):
    items = read_rows(medium_data, "benchmark", ("item_id", "text"))
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force.measure_contamination(
            read_rows(medium_data), items, 10
        )
    ]
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_leading_columns(queries.decontamination(spark, medium_data), schema),
        expected,
    )
