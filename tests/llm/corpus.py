"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random

from pyspark.sql import functions as F

from clicktrail.sources.tables import literal_table

_SYLLABLES = [
    consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiouéü"
]

# Edge cases for splitting text into words, lines and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "x\ty\x0bz\x0c\r\n",
    "no\u00a0break\u3000here",
    "😀 𝒳 世界 e\u0301",
    "nul\0byte",
]


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def replace_words(text, count, seed):
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), count),
        random_words(count, f"new {seed}"),
    ):
        words[index] = word
    return " ".join(words)


def junk_text(kind, seed):
    """Generate deliberately corrupted synthetic text: symbol noise, all caps, a navigation menu or repeated words."""
    words = random_words(random.Random(seed).randint(40, 200), seed)
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(f"{word} {word} {word}" for word in words),
    ][kind % 4]


def mixed_quality_corpus(count):
    """Return texts and their ground-truth quality labels. Every tenth text is junk."""
    is_good = [n % 10 != 0 for n in range(count)]
    return [
        random_text(20 + n % 180, n) if is_good[n] else junk_text(n // 10, n)
        for n in range(count)
    ], list(map(int, is_good))


def docs_table(spark, texts):
    """Build a documents DataFrame. ``doc_id`` is the index in ``texts`` unless the entry is ``(doc_id, text)``."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return literal_table(spark, rows, "doc_id long, text string")


def labels_table(spark, labels):
    return literal_table(spark, labels, "doc_id long, quality int")


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "row", "odd.name")})


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using brute-force label propagation."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
