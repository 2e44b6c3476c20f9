"""Token ids of whole texts, with repeated stretches of text encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from motionlake.llm.text_arrays import text_slices

# Encodings kept by a worker, and the longest stretch worth keeping.
CACHE_ENTRIES = 800_000
CACHE_LENGTH = 40

# Between an ASCII letter and one of these signs a vocabulary of words always splits.
_BEFORE_SIGN = re.compile(rb"(?<=[a-z])(?=[.,;:!?])")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class CachedEncoder:
    """Encodes stretches of text whose ids do not depend on what surrounds them.

    ``encode`` takes new stretches and gives the ids of each, as bytes.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]]):
        self._encode, self._known = encode, {}

    def __call__(self, texts: list[list]) -> list[bytes]:
        """The ids of each text, given as its stretches, as little-endian unsigned 32-bit integers."""
        new = list(set().union(*texts).difference(self._known))
        full = len(self._known) >= CACHE_ENTRIES
        self._known.update(zip(new, self._encode(new)))
        ids = [b"".join(map(self._known.__getitem__, text)) for text in texts]
        for x in new:
            if full or len(x) > CACHE_LENGTH:
                del self._known[x]
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """Encoder for a vocabulary of lower-case words, which drops white space.

    Takes the UTF-8 bytes of some texts. Special tokens are not added, and in
    a text they are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(new: list[bytes]) -> Iterator[bytes]:
        for begin in range(0, len(new), 2000):
            stretches = [x.decode("utf-8", "replace") for x in new[begin : begin + 2000]]
            found = tokenizer.encode(" ".join(stretches), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = np.cumsum([len(x) + 1 for x in stretches])
            ends = (4 * np.searchsorted([at for at, _ in found.offsets], ends)).tolist()
            yield from map(ids.__getitem__, map(slice, [0, *ends], ends))

    cached = CachedEncoder(encode)
    return lambda texts: cached([_BEFORE_SIGN.sub(b" ", text.lower()).split() for text in texts])


def encoded(column: pa.Array, encode: Callable[[list[bytes]], list[bytes]]) -> Iterator[bytes]:
    """The ids of every text of a column, a slice of texts at a time."""
    for texts in text_slices(column):
        data = texts.data.tobytes()
        yield from encode([data[a:b] for a, b in zip(texts.offsets[:-1], texts.offsets[1:])])
