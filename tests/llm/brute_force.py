"""Slow, brute-force reference implementations of the corpus operators. They share no code with the operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_contamination(
    text: str | None, benchmark: list[tuple], window_size: int = 13
) -> tuple:
    """Return the word count, matched word count, matching benchmark item ids, and whether the text is contaminated."""

    def extract_words(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        if size := min(len(item_words := extract_words(item_text)), window_size):
            item_ngrams = set(ngrams(item_words, size))
            for start in range(len(words) - size + 1):
                if tuple(words[start : start + size]) in item_ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    sorted_ids = tuple(
        sorted(str(matched_id) for matched_id in matched_ids if matched_id is not None)
    )
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def find_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return each row's id, its shingle count, and the minimum id in its connected component."""
    shingle_sets = [
        (
            set(ngrams(words, min(shingle_size, len(words))))
            if (words := split_words(text))
            else set()
        )
        for _, text in rows
    ]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def remove_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, int]]:
    """Remove all repeated byte windows and return each text's remaining bytes and number of removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\x01" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((remaining, len(re.findall(b"\x01+", removal_mask))))
    return results


class KneserNey:
    """Dictionary-backed language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(
            token for text in texts for token in self._tokens(text)[order - 1 :]
        )
        self.counts = {
            order: Counter(
                ngram for text in texts for ngram in ngrams(self._tokens(text), order)
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self._discounts(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.totals = defaultdict(int)
        self.spare = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def _tokens(self, text: str | None) -> list:
        return ["start"] * (self.order - 1) + split_words(text) + ["end"]

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.spare[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, then the add-one unigram and Kneser-Ney log10 probabilities."""
        text_ngrams = ngrams(self._tokens(text), self.order)
        counts = [self.words[ngram[-1]] for ngram in text_ngrams]
        total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in text_ngrams),
        )
