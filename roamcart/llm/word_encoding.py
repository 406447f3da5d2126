"""Encoding texts by their distinct space-separated words.

Tokenizers that never join characters across the start of a word give a text the
tokens of its words, one after the other. A corpus repeats its words, so each
distinct word of a batch is encoded once, and words met before are looked up. They are
forgotten beyond `REMEMBERED_BYTES`, since texts without spaces are single long words.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_BYTES = 24 << 20
LONGEST_REMEMBERED = 64


class WordEncoder:
    """Token ids of texts, from `encode`, which maps an array of distinct words to lists of ids."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self.encode = encode
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def lists(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=self.words)
        new = distinct.filter(pc.is_null(place))
        known = len(self.words)
        if len(new):
            place = np.array(pc.fill_null(place, -1))
            place[place < 0] = known + np.arange(len(new))
            place = pa.array(place)
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, self.encode(new)])
        found = self.ids.take(place)
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:  # go on with the latest short words only
            short = pc.less_equal(pc.binary_length(distinct), LONGEST_REMEMBERED)
            self.words, self.ids = distinct.filter(short), found.filter(short)
        return found.take(coded.indices)

    def texts(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of words: all their ids in order, and where each text's ids start."""
        lists = self.lists(words.flatten())
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return lists.flatten().to_numpy(), starts[first].astype(np.int64)


def tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def byte_level_file() -> str:
    """The byte-level tokenizer file in that folder."""
    return os.path.join(tokenizer_folder(), "byte_bpe_50k.json")
