"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
import string
from collections import Counter
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def shingles(text, length=5):
    tokens = words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else []
    return frozenset(" ".join(tokens[start : start + length]) for start in starts)


def links(texts, length=5, threshold_percent=75):
    """Return the Jaccard similarity of every pair of ids that meets the threshold."""
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in texts.items()
        if (shingle_set := shingles(text, length))
    }
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            union = len(left) + len(right) - overlap
            if 100 * overlap >= threshold_percent * union:
                similarities[left_id, right_id] = overlap / union
    return similarities


def find_connected_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            changed |= labels[left] != labels[right]
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def find_secrets(text):
    """Return matches of the base secret patterns as (kind, start, end) tuples."""
    key_pattern = r"(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def rank_ngrams(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def out_of_place_distance(doc_profile, lang_profile, penalty):
    lang_ranks = {ngram: rank for rank, ngram in enumerate(lang_profile)}
    return sum(
        min(abs(lang_ranks[ngram] - rank), penalty) if ngram in lang_ranks else penalty
        for rank, ngram in enumerate(doc_profile)
    )


def find_best_segmentation(pre_token, scores, unknown_score):
    """Return the score and token count of the most likely (Viterbi) segmentation."""
    best = [(0.0, 0)]
    for end, character in enumerate(pre_token, 1):
        candidates = [
            (best[start][0] + scores[piece], best[start][1] + 1)
            for start in range(max(end - 20, 0), end)
            if (piece := pre_token[start:end]) in scores
        ]
        if character not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(character.encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def remove_boilerplate(pages, ratio, min_pages):
    """Return the text of each (host, text) page without the lines that are frequent on its host."""

    def trim(line):
        return line.strip(" \t\v\f\r")

    def is_boilerplate(host, line):
        n = line_counts[host, trim(line)]
        return (
            host is not None
            and trim(line)
            and n >= min_pages
            and n / pages_per_host[host] > ratio
        )

    pages_per_host = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, text in pages
        for line in set(map(trim, (text or "").split("\n")))
    )
    return [
        text
        and "\n".join(
            line for line in text.split("\n") if not is_boilerplate(host, line)
        )
        for host, text in pages
    ]


def compute_source_targets(sizes, weights, total_share, max_epochs):
    """Compute each source's target size by water-filling, using bisection to find the level."""
    low, high = 0.0, 1e15
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            source: min(level * weights[source], max_epochs * size)
            for source, size in sizes.items()
        }
        is_under_budget = sum(targets.values()) < total_share * sum(sizes.values())
        low, high = (level, high) if is_under_budget else (low, level)
    return targets


def jensen_shannon(left, right):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = ([count / sum(counts) for count in counts] for counts in (left, right))
    mixture = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(abs(entropy(mixture) - (entropy(p) + entropy(q)) / 2))
