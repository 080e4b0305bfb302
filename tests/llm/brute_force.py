"""Brute-force reference implementations of the text operators. Documents are (doc_id, text) pairs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE = " \t\n\v\f\r"
_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated = {
        start + n
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def without_repeated_substrings(docs, size):
    """Remove duplicate substrings, yielding (doc_id, removed spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    hash_counts = Counter(
        hash(text[start : start + size])
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        spans = []
        for start in range(len(text) - size + 1):
            if hash_counts[hash(text[start : start + size])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + size,
                    )
                )
        removed_offsets = {offset for span in spans for offset in range(*span)}
        yield doc_id, spans, bytes(
            byte for offset, byte in enumerate(text) if offset not in removed_offsets
        )


def repeated_passages(docs, size):
    """Yield (doc_id, passages) for each document. A passage is (start byte, exclusive end byte, word count)."""
    hash_counts = Counter(
        hash(ngram) for _, text in docs for ngram in sliding_windows(words(text), size)
    )
    for doc_id, text in docs:
        spans = []
        for start, ngram in enumerate(sliding_windows(words(text), size)):
            if hash_counts[hash(ngram)] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + size,
                    )
                )
        word_matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        yield doc_id, [
            (word_matches[start].start(), word_matches[stop - 1].end(), stop - start)
            for start, stop in spans
        ]


def remove_repeated_lines(docs, min_chars, min_documents, select_canonical):
    """Deduplicate lines across documents, yielding (doc_id, n_lines, n_dropped, remaining text) for each."""
    doc_ids_by_line = defaultdict(list)
    for doc_id, text in docs:
        for key in {line.strip(WHITESPACE) for line in lower(text).split("\n")}:
            doc_ids_by_line[key].append(doc_id)

    def should_keep(line, doc_id):
        key = lower(line).strip(WHITESPACE)
        if len(key) < min_chars or len(doc_ids_by_line[key]) < min_documents:
            return True
        return doc_id == select_canonical(
            (candidate for candidate in doc_ids_by_line[key] if candidate is not None),
            default=None,
        )

    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def shingles(text, size):
    tokens = words(lower(text))
    return set(sliding_windows(tokens, min(size, len(tokens)))) if tokens else set()


def near_duplicate_classes(docs, size, threshold_pct=80):
    """Cluster by all-pairs Jaccard similarity, returning (doc_id, n_shingles, component_id, kept) per document."""
    shingle_sets = [
        (doc_id, {hash(shingle) for shingle in shingles(text, size)})
        for doc_id, text in docs
    ]
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    candidates = sorted(
        (doc for doc in shingle_sets if doc[0] is not None and doc[1]),
        key=lambda doc: len(doc[1]),
    )
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        if 100 * len(left) >= threshold_pct * len(right) and find_root(
            left_id
        ) != find_root(right_id):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
                parent[max_root] = min_root
    return [
        (doc_id, len(hashes), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, hashes in shingle_sets
    ]


def find_secrets_by_pattern(text, whole_matches=False):
    """Return (kind, start, end) for each detected secret, sorted by start offset."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(value, size):
    def entropy(window):
        return -sum(
            count / size * math.log2(count / size) for count in Counter(window).values()
        )

    return max(map(entropy, sliding_windows(value, size)), default=None)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def measure_contamination(docs, benchmark_items, size):
    """Measure n-gram overlap with benchmark items, yielding (doc_id, n_words, n_hit, item IDs) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = tokenize_words(text)
        for ngram in sliding_windows(tokens, min(size, len(tokens))) if tokens else []:
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in docs:
        tokens, matched_positions, item_ids = tokenize_words(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            str(item_id) for item_id in item_ids - {None}
        )
