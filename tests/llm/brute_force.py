"""Brute-force reference implementations of the corpus operators. A corpus is a dict mapping ID to text."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def runs_or_whole(words, n):
    return ngrams(words, min(n, len(words))) if words else []


def find_duplicate_clusters(texts, threshold_percent):
    """Return (doc_id, n_shingles, component_id, kept) rows by comparing all document pairs that share a shingle."""
    shingles_by_doc = {
        doc_id: set(runs_or_whole(split_on_whitespace(ascii_lower(text)), 5))
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingles_by_doc[left_id] & shingles_by_doc[right_id])
        if 100 * overlap >= threshold_percent * (
            len(shingles_by_doc[left_id]) + len(shingles_by_doc[right_id]) - overlap
        ):
            min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
            parent[max_root] = min_root
    return [
        (
            doc_id,
            len(shingles_by_doc[doc_id]),
            find_root(doc_id),
            find_root(doc_id) == doc_id,
        )
        for doc_id in shingles_by_doc
    ]


def compute_quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    five_grams = ngrams(words, 5)
    ngram_counts = Counter(five_grams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(five_grams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def compute_contamination(texts, benchmark_items):
    """Return (doc_id, n_words, n_hit, n_items, items_sha256, contaminated) rows by exhaustive n-gram lookup."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items.items():
        for ngram in runs_or_whole(plain_words(text), 13):
            item_ids_by_ngram[ngram].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in texts.items():
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return rows


def find_phrase_positions(text, phrases):
    words = plain_words(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(ngrams(words, len(phrase.split())))
        if list(ngram) == phrase.split()
    )


def find_template_matches(blocks, templates, threshold_percent):
    """Return (block index, label, max containment) matches by comparing every block with every template."""
    matches = []
    for block_index, block_words in enumerate(map(set, map(plain_words, blocks))):
        for label, texts in templates.items():
            counts = [
                (len(block_words & template_words), len(template_words))
                for template_words in map(set, map(plain_words, texts))
            ]
            containments = [
                overlap / size
                for overlap, size in counts
                if 100 * overlap >= threshold_percent * size
            ]
            matches += [(block_index, label, max(containments))] if containments else []
    return sorted(matches)


def best_fit_decreasing(lengths, capacity):
    """Bin-pack items one at a time using best-fit decreasing and return the sorted packed sequence lengths."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
