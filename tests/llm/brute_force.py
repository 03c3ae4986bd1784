"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def repeated_word_positions(texts, size):
    """Return each text's word positions covered by n-grams that repeat anywhere in ``texts``."""
    ngrams_per_text = [windows(words(text), size) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(size)
        }
        for ngrams in ngrams_per_text
    ]


def longest_common_subsequence(first, second):
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if item == other else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, item in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (item != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def are_near_duplicates(first, second):
    normalised = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (first, second)
    )
    a, b = (
        windows(tokens, min(5, len(tokens))) if tokens else [] for tokens in normalised
    )
    if not a or not b:
        return (first or "") == (second or "")

    def meets_threshold(matches):
        return 5 * matches >= 4 * (len(a) + len(b) - matches)

    multiset_overlap = (Counter(a) & Counter(b)).total()
    return meets_threshold(multiset_overlap) and meets_threshold(
        longest_common_subsequence(a, b)
    )


def copy_classes(texts_by_id):
    """Map each document id to the smallest id in its transitive near-duplicate cluster."""
    labels = {doc_id: doc_id for doc_id in texts_by_id}
    for a, b in combinations(texts_by_id, 2):
        if labels[a] != labels[b] and are_near_duplicates(
            texts_by_id[a], texts_by_id[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels
