"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ngrams(items, n):
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def compute_repetition_metrics(text, ngram_sizes):
    tokens = words(text)
    word_chars = sum(map(len, tokens))
    lines = [line for line in (text or "").split("\n") if words(line)]
    dup_lines = list((Counter(lines) - Counter(set(lines))).elements())
    trigram_counts = Counter(ngrams(tokens, 3))
    repeat_starts = [
        i for i, gram in enumerate(ngrams(tokens, 3)) if trigram_counts[gram] > 1
    ]
    metrics = {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(
            {i + offset for i in repeat_starts for offset in range(3)}
        ),
        "dup_line_share": sum(map(len, words(" ".join(dup_lines))))
        / max(word_chars, 1),
    }
    for n in ngram_sizes:
        first_pos = {}
        dup_starts = [
            i
            for i, gram in enumerate(ngrams(tokens, n))
            if first_pos.setdefault(gram, i) < i
        ]
        covered = {i + offset for i in dup_starts for offset in range(n)}
        metrics[f"dup_{n}gram_share"] = sum(len(tokens[i]) for i in covered) / max(
            word_chars, 1
        )
    return metrics


def _extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_card_number(match):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_extract_digits(match)))
    ]
    return (
        14 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def matches(text, patterns):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(texts, window):
    """Return the removed duplicate spans and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                mask[i : i + window] = b"x" * window
            seen.add(data[i : i + window])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", mask)
        ], remaining
    return results


def shingles(text, n_words=5):
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return set(ngrams(tokens, min(n_words, len(tokens)))) if tokens else set()


def near_duplicates(texts, n_words=5, threshold_pct=75):
    """Cluster documents by Jaccard similarity.

    Return each document's shingle count and the minimum ID in its connected component.
    """
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    ):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if labels[left] != labels[right] and 100 * min(sizes) >= threshold_pct * max(
            sizes
        ):
            n_shared = len(shingle_sets[left] & shingle_sets[right])
            if 100 * n_shared >= threshold_pct * (sum(sizes) - n_shared):
                merged = labels[left], labels[right]
                labels = {
                    key: min(merged) if label in merged else label
                    for key, label in labels.items()
                }
    return {doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in texts}


def contamination(texts, benchmark_items, window=10):
    """Return each document's word count, contaminated word count and matched benchmark item IDs."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    ngram_index = defaultdict(set)
    for item_id, tokens in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for gram in ngrams(tokens, min(window, len(tokens))) if tokens else ():
            ngram_index[gram].add(item_id)
    results = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        hits = [
            (i, g)
            for n in ngram_sizes
            for i, g in enumerate(ngrams(tokens, n))
            if g in ngram_index
        ]
        hit_positions = {i + offset for i, gram in hits for offset in range(len(gram))}
        item_ids = {
            str(item)
            for _, gram in hits
            for item in ngram_index[gram]
            if item is not None
        }
        results[doc_id] = len(tokens), len(hit_positions), sorted(item_ids)
    return results
