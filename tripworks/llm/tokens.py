"""Token ids of texts: the tokenizers library behind a cache of words."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripworks.llm.text_arrays import span_hashes, text_slices

#: Places of the cache, and the most ids of a word that it holds; it takes 22 MB however long a process lives.
PLACES, WORD_IDS = 1 << 19, 8
#: Stands between new words that are encoded as one text.
DIVIDER = " 0"
#: Sets the first word of a text, which follows no space, apart from the same word after a space.
_FIRST = np.uint64(0x5851F42D4C957F2D)


def _picked(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs, given where each begins and its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


class WordEncoder:
    """Encodes texts with a tokenizer file, looking up words that it has encoded before.

    The ids equal those of the tokenizer on the whole text, for tokenizers that split texts at white space
    before they merge characters.  A text that holds the string of a special token is encoded as a whole, as that string
    has an id of its own.

    Each word has one place in the cache, by its 64-bit hash, and the last word there stays.  New words are joined by a divider and
    encoded together, which takes half the time of one call a word.  Only the divider gives its id, as no word
    with a 0 is among them.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._divider = self._encode_batch([DIVIDER])[0]
        self._hashes = np.zeros(PLACES, np.uint64)
        self._sizes = np.zeros(PLACES, np.int64)
        self._ids = np.zeros((PLACES, WORD_IDS), np.uint32)

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after another, and how many each has; a word after a space begins with it."""
        together = np.array([word[0] == " " and "0" not in word for word in words]) & (len(self._divider) == 1)
        order = np.concatenate((np.flatnonzero(~together), np.flatnonzero(together)))
        encoded = self._encode_batch([words[k] for k in np.flatnonzero(~together)])
        ids, sizes = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32), np.array([len(x) for x in encoded], np.int64)
        if together.any():
            joined = np.array(self._encode_batch([DIVIDER.join(words[k] for k in np.flatnonzero(together)) + DIVIDER])[0], np.uint32)
            divider = joined == self._divider[0]
            ids, sizes = np.concatenate((ids, joined[~divider])), np.concatenate((sizes, np.diff(np.flatnonzero(divider), prepend=-1) - 1))
        back = np.argsort(order)
        return ids[_picked((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by `end_id`; text k is the UTF-8 between offsets k and k + 1."""
        raw, rows = data.tobytes(), len(offsets) - 1
        # A word goes from one space to the next; the first of a text begins with it.
        spaces = np.flatnonzero(data == 0x20)
        first = np.arange(rows) + np.searchsorted(spaces, offsets[:-1])
        starts, ends = np.empty(len(spaces) + rows, np.int64), np.empty(len(spaces) + rows, np.int64)
        begins = np.zeros(len(starts), bool)
        begins[first] = True
        starts[begins], starts[~begins] = offsets[:-1], spaces + 1
        last = np.append(first[1:], len(starts)) - 1
        stops = np.zeros(len(starts), bool)
        stops[last] = True
        ends[stops], ends[~stops] = offsets[1:], spaces
        hashes = span_hashes(np.append(data, np.uint8(0)), starts, ends, same_case=False) ^ np.where(begins, _FIRST, np.uint64(0))
        places = (hashes % np.uint64(PLACES)).astype(np.int64)
        unknown = np.flatnonzero((self._hashes[places] != hashes) | (self._sizes[places] == 0))
        _, at, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
        at = unknown[at]
        words = [("" if alone else " ") + raw[a:b].decode(errors="replace") for a, b, alone in zip(starts[at].tolist(), ends[at].tolist(), begins[at].tolist())]
        # White space beside a space may belong to it: such a text is encoded as a whole.
        mixed = np.array([word in ("", " ") or word[-1].isspace() or word[word[0] == " "].isspace() for word in words], bool)
        row_of = np.searchsorted(first, unknown[mixed[which]], "right") - 1
        special = [row for name in self._special if name.encode() in raw for row in range(rows) if name.encode() in raw[offsets[row]:offsets[row + 1]]]
        entire = sorted({*row_of.tolist(), *special})
        whole = dict(zip(entire, self._encode_batch([raw[offsets[row]:offsets[row + 1]].decode(errors="replace") for row in entire])))

        # Texts that are encoded as a whole take no ids from their words.
        ids, fresh = self._encode_words([word for word, odd in zip(words, mixed.tolist()) if not odd]) if not mixed.all() else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        new_sizes = np.zeros(len(words), np.int64)
        new_sizes[~mixed] = fresh
        new_begins = np.cumsum(new_sizes) - new_sizes
        sizes = self._sizes[places]
        sizes[unknown] = new_sizes[which]
        from_cache = np.ones(len(sizes), bool)
        from_cache[unknown] = False
        found = np.empty(sizes.sum(), np.uint32)
        targets = np.cumsum(sizes) - sizes
        found[_picked(targets[from_cache], sizes[from_cache])] = self._ids.reshape(-1)[_picked(places[from_cache] * WORD_IDS, sizes[from_cache])]
        found[_picked(targets[unknown], sizes[unknown])] = ids[_picked(new_begins[which], new_sizes[which])]

        # Of new words with the same place only the last is kept.
        short = np.flatnonzero((new_sizes > 0) & (new_sizes <= WORD_IDS))
        _, latest = np.unique(places[at[short]][::-1], return_index=True)
        short = short[::-1][latest]
        kept = places[at[short]]
        self._hashes[kept], self._sizes[kept] = hashes[at[short]], new_sizes[short]
        self._ids.reshape(-1)[_picked(kept * WORD_IDS, new_sizes[short])] = ids[_picked(new_begins[short], new_sizes[short])]

        cuts = np.append(targets, len(found))[np.append(first, len(starts))]
        return [np.append(np.array(whole[row], np.uint32) if row in whole else found[cuts[row]:cuts[row + 1]], np.uint32(end_id)) for row in range(rows)]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a worker process keeps its words from task to task."""
    return WordEncoder(path)


def encoded_texts(tokenizer: str, column: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each row of a text column, a null row being empty; a few rows are encoded at a time."""
    encoder = word_encoder(tokenizer)
    for _, data, offsets in text_slices(column):
        yield from encoder.encode(data, offsets, end_id)
    pa.default_memory_pool().release_unused()
