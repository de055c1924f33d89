"""Brute-force Python reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

from pyspark.sql import DataFrame


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` (default: all) as a multiset of row tuples."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def remove_repeated_spans(rows: list[tuple], n: int) -> Counter:
    """Return each row's ID, word count, removed word count and retained words."""
    min_ranks = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in ngrams(split_words(text), n):
            min_ranks.setdefault(ngram, rank(doc_id))
    result = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(words, n))
            if min_ranks[ngram] < rank(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(n)}
        retained = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
        result[doc_id, len(words), len(removed), retained] += 1
    return result


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower(text))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def connected_components(rows: list[tuple]) -> Counter:
    """Return each row's ID, shingle count, minimum ID in its component and whether they match."""
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * len(shingle_sets[i] | shingle_sets[j]):
            old, new = labels[i], labels[j]
            labels = [new if label == old else label for label in labels]
    min_ids = {}
    for label, (doc_id, _) in sorted(
        zip(labels, rows), key=lambda pair: rank(pair[1][0])
    ):
        min_ids.setdefault(label, doc_id)
    return Counter(
        (doc_id, len(doc_shingles), min_ids[label], min_ids[label] == doc_id)
        for (doc_id, _), doc_shingles, label in zip(
            rows, shingle_sets, labels, strict=True
        )
    )


def contamination(rows: list[tuple], items: list[tuple], n: int = 10) -> Counter:
    """Return each row's ID, term count, matched term count and sorted benchmark item IDs."""
    items_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        if terms := extract_terms(text):
            for ngram in ngrams(terms, min(n, len(terms))):
                items_by_ngram.setdefault(ngram, set()).add(item_id)
    result = Counter()
    for doc_id, text in rows:
        terms = extract_terms(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start, ngram in enumerate(ngrams(terms, length)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram] - {None}
        result[
            doc_id, len(terms), len(hit_positions), tuple(sorted(map(str, item_ids)))
        ] += 1
    return result


def find_minimal_spans(
    terms: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    """Return the minimal spans containing ``phrase`` in order, with up to ``slop`` extra terms."""

    def matches(start: int, stop: int) -> bool:
        remaining = iter(terms[start:stop])
        return all(term in remaining for term in phrase)

    return [
        (start, stop)
        for start in range(len(terms))
        for stop in range(start + 1, min(start + len(phrase) + slop, len(terms)) + 1)
        if matches(start, stop)
        and not matches(start + 1, stop)
        and not matches(start, stop - 1)
    ]


def base_statistics(text: str | None) -> tuple:
    """Return the base quality metrics for ``text``.

    These are the counts of words, word characters, symbols, duplicate lines and words in repeated
    8-grams, followed by whether the text fails the base rules.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams(words, 8))
    starts = [i for i, ngram in enumerate(ngrams(words, 8)) if counts[ngram] > 1]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def exact_duplicate_groups(rows: list[tuple]) -> Counter:
    """Return each row's ID, group minimum ID, group size, keep flag and normalized text digest."""
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    min_ids = {text: min(ids, key=rank) for text, ids in groups.items()}
    return Counter(
        (doc_id, min_ids[text], len(ids), doc_id == min_ids[text], digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    )


def bm25_top_k(rows: list[tuple], items: list[tuple], k: int = 10) -> Counter:
    """Return (item ID, rank, document ID, score) for each item's top ``k`` documents by BM25."""
    term_freqs = [Counter(extract_terms(text)) for _, text in rows]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    n_documents = sum(map(bool, term_freqs))
    n_terms = sum(tf.total() for tf in term_freqs)

    def score(terms: set[str], tf: Counter) -> int:
        length_norm = 10 + 90 * tf.total() * n_documents // max(n_terms, 1)
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in terms & tf.keys()
        )

    result = Counter()
    for item_id, text in items:
        terms = set(extract_terms(text))
        scored = [
            (row[0], score(terms, tf)) for row, tf in zip(rows, term_freqs, strict=True)
        ]
        top_k = sorted(scored, key=lambda hit: (-hit[1], rank(hit[0])))[:k]
        result.update(
            (item_id, pos, *hit) for pos, hit in enumerate(top_k, 1) if hit[1] > 0
        )
    return result


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_levels(leaves: list[str]) -> list[list[str]]:
    """Return all levels of a binary Merkle tree, from the leaves to the root."""
    levels = [leaves]
    while len(top := levels[-1]) > 1:
        levels.append(
            [digest(*top[start : start + 2]) for start in range(0, len(top), 2)]
        )
    return levels


def manifest_entries(rows: list[tuple], edits: dict[tuple, tuple]) -> Counter:
    """Return each row's ID, leaf, subroot, root, proof digest, recomputed root and validity.

    Input rows are ``(doc_id, source, lang, n_chars, text)`` tuples.
    """
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    sorted_rows = sorted(rows, key=lambda row: (rank(row[0]), leaf(row)))
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [build_merkle_levels([*map(leaf, lang_rows)]) for lang_rows in lang_groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    result = Counter()
    for lang_index, (lang_rows, tree) in enumerate(
        zip(lang_groups, trees, strict=True)
    ):
        for row_index, row in enumerate(lang_rows):
            node, siblings = leaf(edits.get(row, row)), []
            for levels, pos in ((tree, row_index), (top_tree, lang_index)):
                for level in levels[:-1]:
                    siblings.append("".join(level[pos ^ 1 : (pos ^ 1) + 1]))
                    node = (
                        digest(siblings[-1], node)
                        if pos % 2
                        else digest(node, siblings[-1])
                    )
                    pos //= 2
            root = top_tree[-1][0]
            result[
                row[0],
                leaf(row),
                tree[-1][0],
                root,
                digest(*siblings),
                node,
                node == root,
            ] += 1
    return result


def classify_url(url: str | None, rules: tuple) -> tuple:
    """Return the URL's host and path, the longest matching rule and that rule's action."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )
