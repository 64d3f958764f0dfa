"""Count BPE tokens without materializing them, to estimate a corpus's token budget or find overlong texts.

Each word starts as a linked list of bytes or characters, with adjacent pairs in a min-heap ordered by rank. Popping the
lowest-ranked pair merges two symbols, so the token count is the initial symbol count minus the number of merges. Only
two numbers per text are returned from Python, and no shuffle is needed.
"""

from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelkit.llm.arrays import sizes_to_offsets, to_structs
from panelkit.llm.frames import require, with_struct_fields
from panelkit.llm.merge_rules import UNMERGEABLE_ID, MergeRules
from panelkit.llm.text import apply_text_udf, to_bytes

CONTEXT_TOKENS = 1024
# Maximum entries and maximum word length in bytes for the per-task token count cache, which is cleared when full.
REMEMBERED_WORDS, REMEMBERED_BYTES = 500_000, 64


def count_tokens(
    docs: DataFrame, rules: MergeRules, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns computed from each row's full ``text``.

    Counts match the tokenizer's own library without BOS, EOS or added special tokens, truncation or padding.
    A special token that appears literally in a text counts as one token for ``tokenizers``, and as plain text for
    ``sentencepiece``. Null and empty texts have zero tokens, and a text of exactly ``limit`` tokens is not over the
    limit. When pairs have equal rank, the leftmost merges first.
    Duplicate rows are preserved, existing columns of the same name are replaced, and empty input gives empty output.
    """
    require(limit >= 0, "limit must not be negative.")
    counts_df = with_struct_fields(
        docs,
        apply_text_udf(TokenCounter(rules).sizes, "n_bytes BIGINT, n_tokens BIGINT"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Per-task token counter. Lookup tables are built lazily on the executor."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.remembered: dict[bytes, int] = {}

    def sizes(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_bytes`` and ``n_tokens`` for each text."""
        words, offsets = self.rules.words(texts)
        encoded = words.dictionary_encode()
        get_cached = self.remembered.get
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [get_cached(word) or self._count(word) for word in distinct_words], np.int64
        )
        token_offsets = sizes_to_offsets(counts[encoded.indices.to_numpy()])[offsets]
        return to_structs(
            n_bytes=np.diff(to_bytes(texts)[1]), n_tokens=np.diff(token_offsets)
        )

    def merges(self, initial: list[int]) -> int:
        """Merge a word's symbols until no ranked pair remains, and return the number of merges."""
        ranks, merged_ids = self._tables
        get_rank, size = ranks.get, len(initial)
        symbols = [*initial, UNMERGEABLE_ID]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        # Current rank of the pair starting at each position. Heap entries with a different rank are stale.
        current_ranks = [
            get_rank(left << 32 | right) for left, right in pairwise(symbols)
        ]
        heap = [
            rank * size + pos
            for pos, rank in enumerate(current_ranks)
            if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if current_ranks[pos] != rank:
                continue
            num_merges += 1
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            symbols[pos] = symbol = merged_ids[
                symbols[pos] << 32 | symbols[removed_pos]
            ]
            next_pos[pos], prev_pos[right], current_ranks[removed_pos] = (
                right,
                pos,
                None,
            )
            current_ranks[pos] = rank = get_rank(symbol << 32 | symbols[right])
            if rank is not None:
                heappush(heap, rank * size + pos)
            if left >= 0:
                current_ranks[left] = rank = get_rank(symbols[left] << 32 | symbol)
                if rank is not None:
                    heappush(heap, rank * size + left)
        return num_merges

    @cached_property
    def _tables(self) -> tuple[dict[int, int], dict[int, int]]:
        """Lookup tables mapping each pair to its rank and to its merged symbol ID."""
        keys, ranks, merged_ids = self.rules.pairs.T.tolist()
        return dict(zip(keys, ranks)), dict(zip(keys, merged_ids))

    def _count(self, word: bytes) -> int:
        symbols = self.rules.symbols(word)
        count = len(symbols) - self.merges(symbols)
        if len(self.remembered) == REMEMBERED_WORDS:
            self.remembered.clear()
        if len(word) <= REMEMBERED_BYTES:
            self.remembered[word] = count
        return count
