"""Byte-level BPE encoding and decoding using vectorized NumPy merge rounds.

Each task splits its texts into words, flattens the distinct words into one byte array, and applies merges in rounds.
A round merges the lowest-ranked pair of every word at once and, in long words, any pair that ranks lowest within
the maximum token length. Ranks are looked up by binary search over the vocabulary's sorted pair keys.
Token ids match those of the ``tokenizers`` library, and no shuffle is needed.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelkit.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    segment_ids,
    chunk_segments,
    run_offsets,
    to_list_array,
    to_structs,
)
from panelkit.llm.frames import require, with_struct_fields
from panelkit.llm.text import (
    MARK,
    OTHER,
    SLICE_BYTES,
    SPACE,
    byte_classes,
    from_bytes,
    apply_text_udf,
    to_bytes,
)

# Contraction suffixes that byte-level tokenizers split into separate words, along with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to themselves in a vocabulary file. All others are escaped as code points starting at 256.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed tokenizer. ``pair_keys`` is sorted and ends with a maximum-value sentinel that has no rank."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    special_ids: dict[bytes, int]
    longest_token: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_bytes(texts)
        boundaries = self.word_cuts(data, offsets)
        words = from_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            encoded.values,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets, ids = from_list_array(id_lists)
        unknown_id = len(self.spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = to_bytes(self.spellings.take(lookup_ids))
        text_bytes = from_bytes(data, token_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )

    def word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets of the words and special tokens in a batch of texts, followed by the end offset."""
        return _find_word_boundaries(data, offsets, self._special_spans(data, offsets))

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        content = data.tobytes()
        present_tokens = sorted(
            (token for token in self.special_ids if token in content),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(content, *bounds)
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[positions] == keys, self.pair_ranks[positions], NO_RANK
        )[pairs.indices.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes(words)
        symbols = self.byte_ids[data]
        word_ids = segment_ids(offsets).astype(np.int32)
        keep_mask = np.ones(len(symbols), bool)
        for token, token_id in self.special_ids.items():
            if (index := words.index(token).as_py()) >= 0:
                symbols[offsets[index]] = token_id
                keep_mask[offsets[index] + 1 : offsets[index + 1]] = False
        symbols, word_ids = self._merge(symbols[keep_mask], word_ids[keep_mask])
        return to_list_array(
            sizes_to_offsets(np.bincount(word_ids, minlength=len(words))),
            symbols[np.argsort(word_ids, kind="stable")],
        )

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run merge rounds until no word has a mergeable pair. Words are returned in completion order."""
        finished = [(symbols[:0], word_ids[:0])]
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        changed = np.ones(len(symbols), bool)
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            ranks[word_offsets[1:] - 1] = NO_RANK
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            drop_mask = min_ranks == NO_RANK
            finished.append((symbols[drop_mask], word_ids[drop_mask]))

            merge_mask = ranks == min_ranks
            if np.diff(word_offsets).max() > self.longest_token:
                merge_mask |= _find_safe_merges(ranks, self.longest_token)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(merge_mask & ~drop_mask)
            )
            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            changed = np.zeros(len(symbols), bool)
            changed[merge_positions] = drop_mask[merge_positions + 1] = True
            remaining = np.flatnonzero(~drop_mask)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            changed = changed[remaining]
        return tuple(map(np.concatenate, zip(*finished)))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in the ``tokenizers`` format, ignoring its truncation and padding settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    require(
        _is_plain_byte_level(spec), f"{path} is not a plain byte-level BPE tokenizer."
    )
    token_to_id = spec["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    left, right, merged = (
        np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges],
            np.int64,
        )
        .reshape(-1, 3)
        .T
    )
    token_ranks = np.full(max(token_to_id.values()) + 1, -1)
    token_ranks[merged] = np.arange(len(merged))
    # Merging all occurrences of a pair at once only matches sequential merging if merges are in dependency order.
    is_ordered = np.maximum(token_ranks[left], token_ranks[right]) < np.arange(
        len(merged)
    )
    require(
        is_ordered.all(),
        f"{path} has merges that use a token before the last merge that makes it.",
    )

    escaped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    byte_to_char = {byte: chr(byte) for byte in VISIBLE_BYTES} | {
        byte: chr(256 + n) for n, byte in enumerate(escaped_bytes)
    }
    unescape = {ord(char): byte for byte, char in byte_to_char.items()}
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {token_id: token for token, token_id in special_ids.items()}
    id_to_bytes |= {
        n: token.translate(unescape).encode("latin-1")
        for token, n in token_to_id.items()
        if n not in id_to_bytes
    }
    keys = left << 32 | right
    sort_order = np.argsort(keys)
    return Vocabulary(
        byte_ids=np.array(
            [token_to_id[byte_to_char[byte]] for byte in range(256)], np.int32
        ),
        pair_keys=np.append(keys[sort_order], np.iinfo(np.int64).max),
        pair_ranks=np.append(sort_order, NO_RANK).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        spellings=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        ),
        special_ids=special_ids,
        longest_token=max(map(len, id_to_bytes.values())),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text`` into ``token_ids``. Null or empty text yields no tokens.

    No special tokens are added, but any that appear literally in the text are encoded as their ids. When
    overlapping pairs have the same rank, the leftmost merges first.
    Duplicate rows are preserved, an existing ``token_ids`` column is replaced, and empty input yields empty output.
    """
    return docs.withColumn("token_ids", apply_text_udf(vocabulary.encode, "array<int>"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in chunk_segments(from_list_array(id_lists)[0], SLICE_BYTES):
                yield vocabulary.decode(id_lists[start:end])

    return df.withColumn("decoded", decode_batches("token_ids"))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    result_fn: Callable[..., pa.Array] = to_structs,
    schema: str = "token_ids ARRAY<INT>, decoded STRING",
) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode`` with one Python worker per task instead of two.

    ``result_fn`` can convert the Arrow columns ``token_ids`` and ``decoded`` to a custom ``schema`` in the same worker.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return result_fn(token_ids=ids, decoded=vocabulary.decode(ids))

    return with_struct_fields(docs, apply_text_udf(round_trip, schema))


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            spec.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the data.

    A word is a run of letters, numbers, whitespace or other characters. The last whitespace character before a
    word is split from its run, and is attached to that word if it is an ASCII space.
    """
    classes = byte_classes(data)
    classes[classes == MARK] = OTHER
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[
        np.array(special_spans, np.int64).ravel()
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        (is_space[:-1] > is_space[1:]) > is_hard_boundary[1:-1]
    )
    last_bytes = data[last_spaces]
    is_boundary[last_spaces[last_bytes == 0x20] + 1] = False
    continuations = np.flatnonzero(last_bytes >= 0x80)
    while len(continuations):
        last_spaces[continuations] -= 1
        continuations = continuations[data[last_spaces[continuations]] < 0xC0]
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_safe_merges(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of pairs guaranteed to merge, as no pair within ``radius`` symbols can consume their symbols first.

    In a run of identical pairs, the merges depend on where the run starts, so a pair is safe only if all earlier ones are.
    """
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    window_mins = np.minimum.reduce(
        [block_mins[:-2], block_mins[1:-1], block_mins[2:]]
    ).clip(max=NO_RANK - 1)
    is_safe = ranks == np.repeat(window_mins, radius)[: len(ranks)]
    positions = np.flatnonzero(is_safe)
    runs = run_offsets(positions - np.arange(len(positions)))
    starts = positions[runs[:-1]]
    is_safe[positions] = np.repeat(
        (starts == 0) | (ranks[starts - 1] != ranks[starts]), np.diff(runs)
    )
    return is_safe


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    indices = np.arange(len(positions))
    runs = run_offsets(positions - indices)
    return positions[(indices - np.repeat(runs[:-1], np.diff(runs))) & 1 == 0]
