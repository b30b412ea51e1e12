"""Group the spelling variants of a vocabulary with a permuterm index.

Each word gets a terminator and is rotated: ``cat`` gives ``cat$``, ``at$c``, ``t$ca`` and ``$cat``. Every character
comes last in one rotation, where the *prefix* before it encodes the rest of the word. Sorting the rotations gives one
*range* per prefix. Words in a range differ by a substitution of the skipped character, or by its deletion if the
word's full rotation equals the prefix. For example, ``t$c`` matches ``cat``, ``cut`` and ``ct``.

A range holds at most one word per character of the alphabet, plus one. A single scan finds each word's neighbour count
and most frequent neighbour, so neighbour pairs are never materialized.
"""

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.rows import text_or_empty
from clicktrail.llm.texts import map_texts
from clicktrail.operators.graph import find_component_roots
from clicktrail.operators.ranking import rank_within
from clicktrail.partitioning import repartition_for_fanout
from clicktrail.sources.scratch import materialize, materialize_and_release

# ASCII letters, and the upper block of Latin-1.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

_TERMINATOR = "\0"
# Each side of a rotation stores fewer literal characters than this. The rest is replaced by a digest of this length.
_MAX_LITERAL_PREFIX_LENGTH = 32


def extract_words(
    docs: DataFrame, min_length: int = 5, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` characters in ``letters``.

    Only A-Z are lowercased. Null and empty texts produce no words. Duplicate rows and rows with a null id are processed
    normally, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letters}{{{min_length},}}+"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def vocabulary(
    occurrences_df: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``."""
    counts_df = occurrences_df.groupBy("word").agg(F.count("*").alias("n"))
    return counts_df.filter(
        F.when(F.col("n") >= min_count, F.length("word") >= min_length)
    )


def _iter_prefixes(word: str) -> Iterator[str]:
    """Yield a bounded-length key for each prefix, starting with the empty one. Equal prefixes get equal keys."""
    hasher, digest = hashlib.blake2b(digest_size=_MAX_LITERAL_PREFIX_LENGTH // 2), ""
    for start in range(0, len(word) + 1, _MAX_LITERAL_PREFIX_LENGTH):
        block = word[start : start + _MAX_LITERAL_PREFIX_LENGTH]
        yield from (
            digest + block[:end]
            for end in range(min(len(block) + 1, _MAX_LITERAL_PREFIX_LENGTH))
        )
        hasher.update(block.encode())
        digest = hasher.hexdigest()


def _iter_index_entries(word: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rotation of a word twice: as a full prefix, and split into a prefix and its skipped character.

    Deleting any of several consecutive identical letters gives the same word, so only the first is ``deletable``.
    """
    prefixes = list(_iter_prefixes(word))
    suffixes = [suffix[::-1] + _TERMINATOR for suffix in _iter_prefixes(word[::-1])][
        ::-1
    ]
    yield from (
        (suffix + prefix, "", False) for suffix, prefix in zip(suffixes, prefixes)
    )
    for i, character in enumerate(word):
        yield suffixes[i + 1] + prefixes[i], character, i == 0 or character != word[
            i - 1
        ]


def _rotate(words: pa.Array) -> pa.Array:
    entry_type = pa.struct(
        {"prefix": pa.string(), "skipped": pa.string(), "deletable": pa.bool_()}
    )
    return pa.array(
        [list(_iter_index_entries(word)) for word in words.to_pylist()],
        pa.list_(entry_type),
    )


def build_permuterm_index(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into its rotations, as ``word_id``, ``prefix``, ``skipped`` character and ``deletable``."""
    entries = map_texts(
        words.sparkSession,
        _rotate,
        "array<struct<prefix string, skipped string, deletable boolean>>",
        1 << 16,
    )
    return (
        repartition_for_fanout(words, "word_id")
        .select("word_id", F.col("word").alias("text"))
        .select("word_id", F.inline(entries))
    )


def _find_neighbors(index_df: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and lowest neighbour id ``best_id`` for each ``word_id`` that has any."""
    prefix_window = Window.partitionBy("prefix").orderBy("word_id")
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_id = F.col("word_id")
    is_shorter = F.col("skipped") == ""
    is_deletable = F.col("deletable")
    longer_id = F.when(~is_shorter, word_id)
    first_id, second_id = (
        F.nth_value(longer_id, offset, ignoreNulls=True).over(full_window)
        for offset in (1, 2)
    )
    substitution_id = F.when(first_id == word_id, second_id).otherwise(first_id)
    deletion_id = F.when(
        is_deletable, F.min(F.when(is_shorter, word_id)).over(full_window)
    )
    insertion_id = F.min(F.when(is_deletable, word_id)).over(full_window)
    n_variants = (
        F.count(longer_id).over(full_window) - 1 + deletion_id.isNotNull().cast("long")
    )
    neighbors_df = index_df.select(
        "word_id",
        F.when(is_shorter, F.count_if(is_deletable).over(full_window))
        .otherwise(n_variants)
        .alias("n_near"),
        F.when(is_shorter, insertion_id)
        .otherwise(F.least(substitution_id, deletion_id))
        .alias("best_id"),
    )
    aggregations = F.sum("n_near").alias("n_near"), F.min("best_id").alias("best_id")
    return neighbors_df.filter("n_near > 0").groupBy("word_id").agg(*aggregations)


def group_variants(words: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its canonical spelling.

    ``n_near`` counts a word's neighbours, the words at edit distance 1 (one code point inserted, deleted or replaced).
    The most frequent neighbour, with ties broken by code-point order, is the word's ``form`` if its count ``form_n`` is
    at least ``min_ratio`` times the word's count. Otherwise both are null. ``root`` is the last word in the chain of
    forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null words, words containing NUL, and words without a positive count are
    dropped. Time and space are linear in word length. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, so min_ratio cannot be {min_ratio}"
        )
    counts_df = words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counts_df = materialize(
        counts_df.filter(F.when(F.col("n") > 0, ~F.col("word").contains(_TERMINATOR)))
    )
    # Assign ids in order of preference, so both the best neighbour and the root can be found by minimum id.
    words = materialize_and_release(
        rank_within(counts_df, [], [F.desc("n"), "word"], "word_id"), counts_df
    )

    meets_min_ratio = F.col("best_n") >= min_ratio * F.col("n")
    forms_df = materialize(
        words.join(_find_neighbors(build_permuterm_index(words)), "word_id", "left")
        .join(
            words.select("word_id", "word", "n").toDF("best_id", "best", "best_n"),
            "best_id",
            "left",
        )
        .select(
            *words.columns,
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            *(
                F.when(meets_min_ratio, F.col(f"best{suffix}")).alias(f"form{suffix}")
                for suffix in ("", "_id", "_n")
            ),
        )
    )
    roots_df = find_component_roots(forms_df.select("word_id", "form_id")).toDF(
        "word_id", "root_id"
    )
    roots_df = roots_df.join(
        words.select("word_id", "word").toDF("root_id", "root"), "root_id"
    )
    return forms_df.join(roots_df, "word_id", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
