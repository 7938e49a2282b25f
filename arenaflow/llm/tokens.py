"""Token ids of whole texts from a byte-level BPE tokenizer file.

Byte-level BPE cuts a text before every space that precedes other characters,
so the ids of a text are those of such pieces in a row. Each worker encodes a
piece once and looks it up afterwards, which is several times faster than
encoding every text in full and gives the same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress, islice
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

PIECE_LIMIT = 400_000
"""Pieces that a worker remembers before it forgets those that came only once."""

_BEFORE_WORD = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Pieces(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class TextEncoder:
    """Encodes lists of texts, without special tokens being added."""

    def __init__(self, tokenizer: Tokenizer, piece_limit: int = PIECE_LIMIT) -> None:
        self._tokenizer = tokenizer
        self._piece_limit = piece_limit
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._opens_piece = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ")
                                      for i in range(tokenizer.get_vocab_size())])
        self._pieces = _Pieces()  # without the space in front of each
        self._ids = np.zeros(0, np.uint32)
        self._starts = self._lengths = np.zeros(0, np.int64)
        self._came_again = np.zeros(0, bool)  # in later texts than those they were learnt from

    def _forget(self) -> None:
        """Keep the pieces that came again since the last call, or none if those are too many."""
        kept = np.flatnonzero(self._came_again)
        if len(kept) > self._piece_limit // 2:
            kept = kept[:0]
        self._pieces = _Pieces(zip(compress(self._pieces, self._came_again.tolist()),
                                   range(len(kept))))
        lengths = self._lengths[kept]
        starts = np.cumsum(lengths) - lengths
        self._ids = self._ids[np.repeat(self._starts[kept] - starts, lengths)
                              + np.arange(lengths.sum())]
        self._starts, self._lengths = starts, lengths
        self._came_again = np.zeros(len(kept), bool)

    def _encode_plainly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), np.uint32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _learn(self) -> None:
        """Encode the pieces that were numbered since the last call."""
        known = len(self._starts)
        new = list(islice(self._pieces, known, None))
        lengths = np.zeros(len(new), np.int64)
        spaced = [i for i, piece in enumerate(new) if " " in piece]
        plain = np.setdiff1d(np.arange(len(new)), spaced)
        found = []
        for i in range(0, len(plain), 5000):  # a piece's first id is the only one with a space
            some = plain[i:i + 5000]
            ids, _ = self._encode_plainly([" " + " ".join([new[k] for k in some])])
            lengths[some] = np.diff(np.append(np.flatnonzero(self._opens_piece[ids]), len(ids)))
            found.append(ids)
        ids, lengths[spaced] = self._encode_plainly([" " + new[k] for k in spaced])
        order = np.concatenate((plain, spaced)).astype(np.int64)
        starts = np.zeros(len(new), np.int64)
        starts[order] = len(self._ids) + np.cumsum(lengths[order]) - lengths[order]
        self._ids = np.concatenate((self._ids, *found, ids))
        self._starts = np.concatenate((self._starts, starts))
        self._lengths = np.concatenate((self._lengths, lengths))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin and end; a null is empty."""
        if len(self._pieces) > self._piece_limit:
            self._forget()
        numbers, openings, bounds = [], [], [0]
        number = self._pieces.__getitem__
        for text in texts:
            text = text or ""
            if any(token in text for token in self._added):
                opening, rest = text, []
            elif _LOOSE_SPACE.search(text):
                opening, *rest = _BEFORE_WORD.split(text)
            else:
                opening, *rest = text.split(" ")
            openings.append(opening)
            numbers.append(0)
            numbers.extend(map(number, rest))
            bounds.append(len(numbers))
        known = len(self._starts)
        self._learn()
        first_ids, first_lengths = self._encode_plainly(openings)
        numbers = np.array(numbers, np.int64)
        self._came_again = np.append(self._came_again, np.zeros(len(self._starts) - known, bool))
        self._came_again[numbers[numbers < known]] = True
        numbers[bounds[:-1]] = len(self._starts) + np.arange(len(openings))
        lengths = np.concatenate((self._lengths, first_lengths))[numbers]
        starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(first_lengths)
                                 - first_lengths))[numbers]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        source = np.repeat(starts - ends[:-1], lengths)
        source += np.arange(len(source))
        return np.concatenate((self._ids, first_ids))[source], ends[bounds]


@lru_cache(maxsize=2)
def text_encoder(path: str, piece_limit: int = PIECE_LIMIT) -> TextEncoder:
    """The encoder of this process for a tokenizer file.

    A larger ``piece_limit`` costs memory, about 200 bytes a piece, and saves time."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return TextEncoder(Tokenizer.from_file(path), piece_limit)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each of them."""
    return (np.insert(ids, bounds[1:], np.uint32(end_id)).astype(np.uint32),
            bounds + np.arange(len(bounds)))
