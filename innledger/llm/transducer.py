"""Streaming byte-pair encoding (BPE) with bounded lookahead, and incremental UTF-8 decoding.

Later symbols in a word can change an earlier token only through a chain of merges of increasing rank,
each extending one token further left. The longest such chain in the merge list therefore bounds the
required lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import codecs
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pandas as pd

from innledger.llm.arrays import sizes_to_offsets

Merge = tuple[int, int, int]

_NO_TOKEN = -1


def compute_lookahead(merges: Sequence[Merge], widths: dict[int, int]) -> int:
    """Return how many symbols must follow a token for it to be final, given (left, right, merged) in rank order.

    `lookaheads[t]` is the maximum length of the input suffix that can still be retokenised when t is
    its first token. A merge with t on its right extends that suffix to the token on its left.
    """
    lookaheads = defaultdict(int)
    for left, right, merged in merges:
        lookaheads[left] = max(
            lookaheads[left], widths.get(left, 1) + lookaheads[right]
        )
        lookaheads[merged] = lookaheads[left]
    return max(lookaheads.values(), default=0)


class MergeTransducer:
    """Streaming BPE encoder that processes one word at a time and buffers at most `capacity` symbols."""

    def __init__(self, merges: Sequence[Merge]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index([left << 32 | right for left, right, _ in merges])
        self._merged = [merged for _, _, merged in merges]
        self._widths, undefined_tokens = {}, set(self._merged)
        for left, right, merged in merges:
            if (
                left in undefined_tokens
                or right in undefined_tokens
                or merged not in undefined_tokens
            ):
                raise ValueError(
                    "every token must be made by one merge, ahead of the merges that use it"
                )
            undefined_tokens.remove(merged)
            self._widths[merged] = self._widths.get(left, 1) + self._widths.get(
                right, 1
            )
        self.lookahead = compute_lookahead(merges, self._widths)
        self.capacity = 2 * self.lookahead + max(self._widths.values(), default=1)
        self.held: list[int] = []

    def feed(self, symbols: list[int], ends_word: bool) -> list[int]:
        """Consume more symbols of the current word and return the newly finalised tokens."""
        tokens, consumed = [], 0
        while len(self.held) + len(symbols) - consumed > self.capacity:
            free_slots = self.capacity - len(self.held)
            self.held += symbols[consumed : consumed + free_slots]
            consumed += free_slots
            tokens += self._release()
        self.held += symbols[consumed:]
        if ends_word:
            tokens += self._merge(self.held)
            self.held = []
        return tokens

    def encode_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words and return a flat token array with per-word offsets.

        Only words that exceed the buffer capacity are streamed. The remaining symbols of all words
        are merged in one vectorised batch, which is far cheaper than merging word by word.
        """
        tokens = np.full(len(symbols), _NO_TOKEN, np.int32)
        starts = offsets[:-1].copy()
        ends = offsets[1:]
        for word_idx in np.flatnonzero(ends - starts > self.capacity):
            for chunk_start in range(starts[word_idx], ends[word_idx], self.capacity):
                chunk_end = min(chunk_start + self.capacity, ends[word_idx])
                final_tokens = self.feed(
                    symbols[chunk_start:chunk_end].tolist(), ends_word=False
                )
                tokens[starts[word_idx] : starts[word_idx] + len(final_tokens)] = (
                    final_tokens
                )
                starts[word_idx] = chunk_end - len(self.held)
            self.held = []
        for span_starts, merged in self._merge_together(symbols, starts, ends - starts):
            tokens[span_starts[:, None] + np.arange(merged.shape[1])] = merged
        return (
            tokens[tokens != _NO_TOKEN],
            sizes_to_offsets(tokens != _NO_TOKEN)[offsets],
        )

    def _merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vectorise `_merge` over many spans, yielding the starts and tokens of finished spans by length.

        Spans of equal length form the rows of a matrix, padded on both sides with a sentinel that never merges.
        Each merge shortens every active row by one, so those rows are batched with the next shorter spans.
        """
        max_len = sizes.max(initial=0)
        merged_ids = np.array(self._merged, np.int32)
        row_starts, tokens, ranks = (
            starts[:0],
            np.empty((0, max_len + 2), np.int32),
            np.empty((0, max_len + 1), np.uint32),
        )
        for length in range(max_len, 0, -1):
            if len(new_starts := starts[sizes == length]):
                new_rows = np.full((len(new_starts), length + 2), _NO_TOKEN, np.int32)
                new_rows[:, 1:-1] = symbols[new_starts[:, None] + np.arange(length)]
                row_starts, tokens = np.concatenate(
                    [row_starts, new_starts]
                ), np.vstack([tokens, new_rows])
                ranks = np.vstack(
                    [ranks, self._ranks_of(new_rows[:, :-1], new_rows[:, 1:])]
                )
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            active = min_ranks < len(merged_ids)
            yield row_starts[~active], tokens[~active, 1:-1]

            row_starts, tokens, ranks, pos, min_ranks = (
                arr[active] for arr in (row_starts, tokens, ranks, pos, min_ranks)
            )
            rows = np.arange(len(pos))
            merged = merged_ids[min_ranks]
            is_before = np.arange(length + 1) < pos[:, None]
            tokens = np.where(is_before, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._ranks_of(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks_of(merged, tokens[rows, pos + 1])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Missing pairs (-1) wrap around to the maximum uint32 value."""
        pair_keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )

    def _release(self) -> list[int]:
        """Flush and return the tokens that are followed by at least `lookahead` buffered symbols."""
        final_tokens, consumed = [], 0
        for token in self._merge(self.held.copy()):
            width = self._widths.get(token, 1)
            if consumed + width + self.lookahead > len(self.held):
                break
            final_tokens.append(token)
            consumed += width
        del self.held[:consumed]
        return final_tokens

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-ranked merge in place, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        no_merge_rank = len(self._merged)
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while ranks and (min_rank := min(ranks)) != no_merge_rank:
            pos = ranks.index(min_rank)
            tokens[pos] = token = merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], token), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((token, tokens[pos + 1]), no_merge_rank)
        return tokens


class TextDecoder:
    """Incremental UTF-8 decoder that buffers up to three bytes of an incomplete character."""

    def __init__(self):
        self.pending = b""

    def feed(self, data: bytes, ends_text: bool = False) -> str:
        """Return the characters completed by `data`, replacing invalid bytes with U+FFFD."""
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", ends_text)
        self.pending = data[consumed:]
        return text
