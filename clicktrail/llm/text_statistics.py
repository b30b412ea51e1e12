"""Character, word and line counts per document, and the text quality ratios derived from them."""

import enum
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm.texts import Words, character_table, code_points, run_starts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

Counts = dict[str, np.ndarray]

# Maps each ratio to its (numerator, denominator) count names.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "lower_share": ("n_lower", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


class _CharClass(enum.IntEnum):
    SPACE, SYMBOL, UPPER, LOWER, DIGIT, PUNCTUATION, OTHER = range(7)


_CHAR_CLASS_BY_CATEGORY = {
    "L": _CharClass.LOWER,
    "M": _CharClass.LOWER,
    "N": _CharClass.DIGIT,
    "P": _CharClass.PUNCTUATION,
}


def _classify_character(character: str) -> int:
    if character in " \t\n\x0b\x0c\r":
        return _CharClass.SPACE
    if character in SYMBOLS:
        return _CharClass.SYMBOL
    if character.isupper():
        return _CharClass.UPPER
    return _CHAR_CLASS_BY_CATEGORY.get(
        unicodedata.category(character)[0], _CharClass.OTHER
    )


def _character_counts(texts: pa.Array) -> Counts:
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    char_classes = character_table(_classify_character).take(
        code_points("".join(texts.to_pylist()))
    )
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_CharClass), lengths) + char_classes
    )
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CharClass))
        .reshape(-1, len(_CharClass))
        .T
    )
    return {
        "word_chars": lengths - counts[_CharClass.SPACE],
        "n_symbols": counts[_CharClass.SYMBOL],
        "n_upper": counts[_CharClass.UPPER],
        "n_lower": counts[_CharClass.LOWER],
        "n_digits": counts[_CharClass.DIGIT],
        "n_punctuation": counts[_CharClass.PUNCTUATION],
    }


def _frequencies(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    keys = np.sort((text_indices << 32) | codes)
    starts = run_starts(keys)
    return keys[starts] >> 32, np.diff(starts, append=len(keys))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.words_left() >= REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[starts] + words.owners[starts].astype(
        np.uint64
    )
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_positions, duplicate_positions + 1])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered


def _word_counts(texts: pa.Array) -> Counts:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    text_indices, frequencies = _frequencies(words.owners, words.codes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_indices, frequencies)
    return {
        "n_words": words.counts,
        "n_short_words": np.bincount(words.owners[lengths <= 3], minlength=len(texts)),
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_top_word": max_frequencies,
        "n_stutters": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(words)], minlength=len(texts)
        ),
    }


def _line_counts(texts: pa.Array) -> Counts:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    distinct_line_text_indices, _ = _frequencies(
        text_indices,
        lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy(),
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
    }


def text_counts(texts: pa.Array) -> Counts:
    """Compute the counts referenced by ``RATIOS``, with one value per text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines equal to an earlier
    line, ``n_stutters`` counts words equal to the previous word, and short words have at most three characters.
    ``n_repeat_words`` counts words covered by a repeated 5-gram, including its first occurrence.
    """
    return _character_counts(texts) | _word_counts(texts) | _line_counts(texts)


def text_ratios(counts: Counts, names: tuple[str, ...] = tuple(RATIOS)) -> np.ndarray:
    """Return a matrix with one row per text and one column per named ratio. A zero denominator yields 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in map(RATIOS.get, names)
        ]
    )
