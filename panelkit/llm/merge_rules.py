"""Load the BPE merge rules needed for token counting from a ``tokenizers`` or ``sentencepiece`` file."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from panelkit.llm.bpe import Vocabulary, load_vocabulary
from panelkit.llm.frames import require
from panelkit.llm.text import from_bytes, to_bytes

# SentencePiece's whitespace marker. A literal occurrence in the input is treated as a space.
SPACE_MARK = "▁"
# Placeholder id for symbols that are not part of any merge pair.
UNMERGEABLE_ID = -1


@dataclass(frozen=True)
class MergeRules:
    """A BPE pre-tokenizer (``words``), word-to-symbol encoder (``symbols``) and merge table (``pairs``).

    Tokens never cross word boundaries. ``words`` also returns per-text word offsets. Each row of ``pairs`` holds the
    pair key (left symbol in the upper 32 bits), its rank and the merged symbol. Different pairs may share a rank.
    """

    words: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    symbols: Callable[[bytes], list[int]]
    pairs: np.ndarray


def load_merge_rules(path: str) -> MergeRules:
    """Load a byte-level BPE tokenizer from a ``.json`` file, or one with byte fallback from a ``.model`` file."""
    if path.endswith(".model"):
        return _load_sentencepiece_rules(path)
    vocabulary = load_vocabulary(path)
    keys = vocabulary.pair_keys[:-1]
    ranks = vocabulary.pair_ranks[:-1]
    symbols = partial(
        _byte_symbols, vocabulary.byte_ids.tolist(), set(vocabulary.special_ids)
    )
    pairs = np.column_stack([keys, ranks, vocabulary.merged_ids[ranks]])
    return MergeRules(partial(_split_byte_level_words, vocabulary), symbols, pairs)


def _split_byte_level_words(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_bytes(texts)
    boundaries = vocabulary.word_cuts(data, offsets)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _byte_symbols(byte_ids: list[int], special: set[bytes], word: bytes) -> list[int]:
    return [UNMERGEABLE_ID] if word in special else [byte_ids[byte] for byte in word]


def _load_sentencepiece_rules(path: str) -> MergeRules:
    """Load SentencePiece merge rules: two symbols merge if their concatenation is a piece, highest score first."""
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
    ids = {
        model.id_to_piece(i): i
        for i in range(len(model))
        if not any(check(i) for check in reserved_checks)
    }
    ranks = [-model.get_score(piece_id) for piece_id in ids.values()]
    # Unigram models have non-integer scores, and user-defined pieces all score 0.
    is_supported = (
        all(rank.is_integer() for rank in ranks)
        and ranks.count(0) <= 1
        and sum(map(model.is_byte, range(len(model)))) == 256
        and model.normalize("A  ﬁ\t") == " A  ﬁ\t".replace(" ", SPACE_MARK)
        and all(
            SPACE_MARK not in piece.lstrip(SPACE_MARK) and ids.keys() >= set(piece)
            for piece in ids
        )
    )
    require(
        is_supported,
        f"{path} is not a BPE model with byte fallback that leaves its texts as they are.",
    )
    pairs = [
        (ids[piece[:split]] << 32 | ids[piece[split:]], int(rank), piece_id)
        for (piece, piece_id), rank in zip(ids.items(), ranks)
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    ]
    char_ids = {
        piece.replace(SPACE_MARK, " "): [piece_id]
        for piece, piece_id in ids.items()
        if len(piece) == 1
    }
    return MergeRules(
        _split_sentencepiece_words,
        partial(_character_symbols, char_ids),
        np.array(pairs, np.int64).reshape(-1, 3),
    )


def _split_sentencepiece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping their leading spaces. Each non-empty text is prefixed with an extra space."""
    data, offsets = to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    starts = np.unique(offsets)[:-1]
    data = np.insert(data, starts, ord(" "))
    offsets = offsets + np.searchsorted(starts, offsets)
    is_space = data == ord(" ")
    boundaries = np.union1d(offsets, 1 + np.flatnonzero(is_space[1:] > is_space[:-1]))
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _character_symbols(letters: dict[str, list[int]], word: bytes) -> list[int]:
    """Map a word's characters to symbol ids. Out-of-vocabulary characters fall back to one token per byte."""
    return [
        symbol
        for char in word.decode()
        for symbol in letters.get(char) or [UNMERGEABLE_ID] * len(char.encode())
    ]
