"""Vectorized word tokenization of Arrow text batches, without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from panelkit.llm.arrays import (
    GOLDEN_GAMMA,
    load_uint64_windows,
    mix64,
    sizes_to_offsets,
    chunk_segments,
    concat_ranges,
    reduce_segments,
)

# Approximate batch size for text UDFs, which bounds Python worker memory. A single long text can exceed it.
SLICE_BYTES = 1 << 20

LETTER, NUMBER, MARK, SPACE, OTHER = range(5)


def sanitize_text(column_name: str = "text") -> Column:
    """Prepare a column for text UDFs by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per text."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, batch_texts_by_bytes(texts, batch_bytes))

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and expression that uses its result.
    return apply.asNondeterministic()(sanitize_text())


def batch_texts_by_bytes(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``batch_bytes`` bytes, without splitting any text."""
    for start, end in chunk_segments(to_bytes(texts)[1], batch_bytes):
        yield texts[start:end]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, and its value offsets."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def character_classes(code_points: Iterable[int]) -> np.ndarray:
    """Classify each code point as a letter, number, combining mark, whitespace or other."""
    characters = pa.array(map(chr, code_points), pa.string())
    conditions = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, r"\pM"),
        pc.match_substring_regex(characters, r"[\pZ\x09-\x0D\x85]"),
    )
    return np.select(
        list(map(np.asarray, conditions)), [LETTER, NUMBER, MARK, SPACE], OTHER
    ).astype(np.uint8)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.concatenate(
        [np.arange(128), np.flatnonzero(np.bincount(code_points))]
    )
    lookup = np.zeros(max(distinct_code_points[-1] + 1, 256), np.uint8)
    lookup[distinct_code_points] = character_classes(distinct_code_points)
    classes = np.frombuffer(bytearray(data).translate(lookup[:256].tobytes()), np.uint8)
    classes[non_ascii_indices] = lookup[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return classes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    windows = load_uint64_windows(data)
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    sizes = ends - starts
    hashes = (
        mix64(windows[starts] & masks[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    num_tail_blocks = (sizes[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, num_tail_blocks)
    span_ids = np.repeat(long_spans, num_tail_blocks)
    tail_hashes = mix64(
        windows[starts[span_ids] + block_offsets]
        & masks[np.minimum(sizes[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] += reduce_segments(
        np.add,
        mix64(tail_hashes + block_offsets.view(np.uint64)),
        sizes_to_offsets(num_tail_blocks),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans.

    Text ``i`` has the bytes ``origins[i]:origins[i + 1]`` and the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        sizes = self.ends - self.starts
        return from_bytes(
            self.data[concat_ranges(self.starts, sizes)], sizes_to_offsets(sizes)
        ).view(pa.string())

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Deduplicate by hash, returning the distinct words and each original word's index into them."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[word_ids] = np.arange(len(word_ids))
        spans = self.starts[distinct_indices], self.ends[distinct_indices]
        return (
            Words(
                self.data,
                self.origins[[0, -1]],
                *spans,
                np.array([0, len(distinct_indices)])
            ),
            word_ids,
        )

    def character_grams(self, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each word's byte n-grams of the given sizes (at most 8), and per-word offsets.

        Words are first padded with a space at both ends. A word too short for a given size is hashed whole instead.
        """
        lengths = self.ends - self.starts
        padded_offsets = sizes_to_offsets(lengths + max(sizes) + 1)
        padded = np.full(padded_offsets[-1], ord(" "), np.uint8)
        padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = self.data[
            concat_ranges(self.starts, lengths)
        ]
        counts = np.maximum(lengths[:, None] + 3 - np.array(sizes), 1).ravel()
        masks = np.tile(
            np.array([2 ** (8 * size) - 1 for size in sizes], np.uint64), len(lengths)
        )
        ngrams = load_uint64_windows(padded)[
            concat_ranges(np.repeat(padded_offsets[:-1], len(sizes)), counts)
        ] & np.repeat(masks, counts)
        return mix64(ngrams), sizes_to_offsets(counts)[:: len(sizes)]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, without normalizing them."""
    data, offsets = to_bytes(texts)
    return _find_word_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def folded_words(texts: pa.Array, numbers: bool = True) -> Words:
    """Tokenize texts into lowercase runs of letters, combining marks and, if ``numbers`` is true, numbers."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    classes = byte_classes(data)
    return _find_word_spans(
        data,
        offsets,
        classes <= MARK if numbers else (classes == LETTER) | (classes == MARK),
    )


def word_ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive words. N-grams may cross text boundaries."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngrams = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += word_hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    return Words(
        data,
        offsets,
        starts,
        np.flatnonzero(is_word_byte > continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
