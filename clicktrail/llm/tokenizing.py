"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split into fragments at boundaries that no token spans, and each
worker caches the encoded fragments. If splitting changes a tokenizer's output, whole texts are encoded instead.
"""

import functools
import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from clicktrail.errors import InputError
from clicktrail.llm.texts import as_lists, map_texts

MAX_TOKENIZER_BYTES = 64 << 20

_REMEMBERED_BYTES = 48 << 20
_CHUNK_BYTES = 1 << 18
_FRAGMENTS_PER_CALL = 4096

# Each slice scans the entire fragment cache, so smaller slices are slower and larger ones use more memory.
_SLICE_BYTES = 4 << 20

# Covers every type of fragment boundary, next to characters that tokenizers handle differently.
_PROBE = (
    "It's a test, isn't it?  Yes.\n\n  x = 12.50; y\t\r\nend.\n"
    "Été d’Σ. мир е́   b　 世界! a, (b) c \n"
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def map_tokens(
    spark: SparkSession,
    path: str,
    compute: Callable[[pa.ListArray], pa.Array],
    result_type: str,
) -> Column:
    """Tokenize the ``text`` column and apply ``compute`` to the token ids. No special tokens are added.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise InputError(
            f"{path} is larger than the {MAX_TOKENIZER_BYTES} bytes that a tokenizer may have"
        )
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return map_texts(
        spark,
        lambda texts: compute(_get_encoder(definition.value).encode(texts)),
        result_type,
        _SLICE_BYTES,
    )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before word-ending whitespace or punctuation. Return the fragments and each text's offset in them."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    prev_bytes = data[:-2]
    current_bytes = data[1:-1]
    next_bytes = data[2:]
    is_space = current_bytes == ord(" ")
    word_follows = functools.reduce(
        np.logical_and,
        (next_bytes != lead for lead in _WIDE_SPACE_LEADS),
        next_bytes > ord(" "),
    )
    word_precedes = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    letter_precedes = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : 1 + len(current_bytes)] = (
        (is_space & word_follows)
        | ((is_space | (current_bytes == ord("\n"))) & word_precedes)
        | (
            ((current_bytes == ord(".")) | (current_bytes == ord(",")))
            & letter_precedes
        )
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(boundaries, offsets)


def _append_chunk(stored: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    """Return ``stored`` with ``new_chunk`` appended. To limit peak memory, only a small trailing chunk is copied."""
    chunks = stored.chunks
    if chunks and chunks[-1].nbytes < _CHUNK_BYTES:
        new_chunk = pa.concat_arrays([chunks.pop(), new_chunk])
    return pa.chunked_array([*chunks, new_chunk])


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded fragments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.chunked_array([], pa.string())
        self._known_ids = pa.chunked_array([], pa.list_(pa.uint32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE, *added_tokens, _PROBE])])
        self.by_fragments = self._encode_by_fragments(probe).equals(
            self._encode_each(probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_fragments(texts)
            if self.by_fragments
            else self._encode_each(texts)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(strings), _FRAGMENTS_PER_CALL):
            batch = strings[start : start + _FRAGMENTS_PER_CALL]
            token_ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        sizes = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
        return as_lists(
            np.fromiter(
                itertools.chain.from_iterable(token_ids), np.uint32, sizes.sum()
            ),
            sizes,
        )

    def _encode_by_fragments(self, texts: pa.Array) -> pa.ListArray:
        fragments, text_offsets = _split_into_fragments(texts)
        encoded = fragments.dictionary_encode()
        token_ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Frequent fragments tend to appear early, so evict the newer half of the cache.
            midpoint = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:midpoint],
                self._known_ids[:midpoint],
            )
        match_indices = pc.index_in(self._known, fragments)
        cached_ids = self._known_ids.filter(match_indices.is_valid())
        result_indices = np.full(len(fragments), -1)
        result_indices[match_indices.drop_null().to_numpy()] = np.arange(
            len(cached_ids)
        )
        cache_misses = fragments.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(cached_ids) + np.arange(
            len(cache_misses)
        )
        new_ids = self._encode_each(cache_misses)
        self._known, self._known_ids = _append_chunk(
            self._known, cache_misses
        ), _append_chunk(self._known_ids, new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(result_indices)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
