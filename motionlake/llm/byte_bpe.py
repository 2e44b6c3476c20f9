"""Byte-level BPE encoding and decoding with a sentencepiece model made from ranks.

The model is serialised straight from the vocabulary: every byte stands for
one character, pieces are scored by their negative rank, and normalisation is
off, so that merges happen in the order of the ranks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlake.llm.token_ids import CachedEncoder, encoded, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How texts are split before merging: contractions, then letters, digits or other signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that stand for the 256 bytes: none is white space or changes in normalisation.
FIRST_CHARACTER = 0x4E00
# Unicode white space.
_SPACES = r"\t\n\v\f\r \x85\xa0  -     　"
# White space with the word after it, cut once more between an ASCII letter and a sign
# such as a full stop: the split pattern never joins across the end of such a stretch.
_STRETCH = re.compile(f"[{_SPACES}]*[A-Za-z]+(?=[.,;:!?])|[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def as_characters(data: bytes) -> str:
    """One character per byte."""
    return (np.frombuffer(data, np.uint8).astype("<u2") + FIRST_CHARACTER).astype("<u2").tobytes().decode("utf-16-le")


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(number: int, data: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; one unknown piece follows them.

    Fields of the model file: 1 pieces (1 text, 2 score, 3 type: 1 normal,
    2 unknown), 2 trainer (3 model type: 2 BPE, 40 id of the unknown piece, 41 to 43
    ids of other special pieces: none), 3 normaliser (1 name, 3 to 5 switches: off).
    """
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [
        _message(1, _message(1, as_characters(token).encode()) + b"\x15" + struct.pack("<f", -rank) + b"\x18\x01")
        for token, rank in sorted(ranks.items(), key=lambda item: item[1])
    ]
    pieces.append(_message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + b"\x18\x02"))
    none = (1 << 64) - 1
    trainer = _varint(3 << 3) + _varint(2) + _varint(40 << 3) + _varint(len(ranks))
    trainer += b"".join(_varint(number << 3) + _varint(none) for number in (41, 42, 43))
    normaliser = _message(1, b"identity") + b"".join(_varint(number << 3) + b"\x00" for number in (3, 4, 5))
    return b"".join(pieces) + _message(2, trainer) + _message(3, normaliser)


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import sentencepiece

        self._ranks = ranks
        self._tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self._model = sentencepiece.SentencePieceProcessor()
        self._model.LoadFromSerializedProto(serialise_model(ranks))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cached = CachedEncoder(self._encode_stretches)

    def _encode_stretches(self, stretches: list[str]) -> Iterator[bytes]:
        """Each match of the split pattern by itself: whole if the vocabulary has it, else merged."""
        split = [self._split(stretch) for stretch in stretches]
        ids = {}
        new = []
        for part in set().union(*split):
            part_bytes = part.encode()
            if part_bytes in self._ranks:
                ids[part] = (self._ranks[part_bytes],)
            else:
                new.append((part, part_bytes))
        characters = as_characters(b"".join(data for _, data in new))
        ends = np.cumsum([len(data) for _, data in new], dtype=np.int64).tolist()
        pieces = list(map(characters.__getitem__, map(slice, [0, *ends], ends)))
        ids.update(zip((part for part, _ in new), self._model.encode(pieces, num_threads=1) if pieces else ()))
        for parts in split:
            yield array("I", chain.from_iterable(map(ids.__getitem__, parts))).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self._cached([_STRETCH.findall(text.decode("utf-8", "replace")) for text in texts])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, made once per worker."""
    return ByteBpe(read_ranks(path))


SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY, with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per document: doc_id, n_tokens, hashes of the ids and of
    the decoded bytes, and the ids (little-endian unsigned 32-bit; null unless
    ``with_ids``). A null text counts as empty. Special tokens are ordinary
    text. ``tokenizer_dir`` must hold the vocabulary on every machine.
    """
    path = tokenizer_file(vocabulary, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            rows = []
            for ids in encoded(batch.column(1), bpe.encode):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest(), ids if with_ids else None))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.string(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, SCHEMA)
