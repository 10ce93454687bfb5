"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks. Each byte is mapped to one character, each
byte string becomes a sentencepiece piece scored by its negative rank, and normalisation is switched
off; sentencepiece's BPE then merges the pair of lowest rank first, leftmost on ties, which is the
byte-level BPE rule. Piece ids equal ranks. Texts are split by the vocabulary's pattern first and
each pre-token is encoded on its own. Decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import map_texts, text_or_empty

#: How texts are split before merging, for the kinds of characters that go in the braces: letters, numbers, white space.
#: Letters stand first, as most matches are words.
_SPLIT = " ?[{0}]+|'(?:[stmd]|re|ve|ll)| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
_KINDS = r"\p{L}", r"\p{N}", r"\s"
#: The pattern that goes with the rank files.
SPLIT_PATTERN = _SPLIT.format(*_KINDS)

#: Byte b is written as the character U+0100 + b: never white space, a control or an ASCII character.
ALPHABET = "".join(chr(0x100 + b) for b in range(256))
_BYTES_OF = codecs.charmap_build(ALPHABET)

#: Pre-tokens whose ids a task remembers, and their longest length; others are encoded each time.
CACHED_PRETOKENS = 200_000
CACHED_LENGTH = 64
#: Pre-tokens that the model gets at once; its memory grows with their length.
WORDS_AT_ONCE = 500


def to_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", ALPHABET)[0]


def to_bytes(characters: str) -> bytes:
    return codecs.charmap_encode(characters, "strict", _BYTES_OF)[0]


def parse_ranks(lines: Iterable[str]) -> list[bytes]:
    """Byte strings in rank order, from lines of ``base64 rank``. Ranks must run from 0 without gaps."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in pairs]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: length-delimited, 32-bit float or varint by the value's type."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks.

    The piece for unknown characters, which the format demands, takes the id after the last rank; the
    256 single bytes must be among the tokens, so it never occurs.
    """
    if len({t for t in tokens if len(t) == 1}) != 256:
        raise ValueError("the vocabulary must hold all 256 single bytes")
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, to_characters(t).encode()) + _field(2, -float(rank)) + _field(3, normal)
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # Identity normalisation: no dummy prefix, white space neither removed nor escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def _characters(kind: str) -> str:
    """The characters up to U+FFFF that ``regex`` counts as ``kind``, as ranges in a character class."""
    plane = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{kind}+", plane))


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that gives all matches of ``pattern`` in a text.

    ``re`` finds words in about half the time of ``regex`` but doesn't know letters and numbers as Unicode lists them, so
    they are written out for it. Texts with characters beyond U+FFFF, for which that is slow, and other patterns
    are left to ``regex``.
    """
    general = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return general
    short, beyond = re.compile(_SPLIT.format(*map(_characters, _KINDS))).findall, re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: general(text) if beyond(text) else short(text)


class ByteBpe:
    """Encoder and decoder over one vocabulary; ids travel as little-endian unsigned 32-bit bytes."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = splitter(pattern)
        self._unknown = self._model.get_piece_size() - 1
        self._token_bytes = np.array([to_bytes(self._model.id_to_piece(i)) for i in range(self._unknown)], object)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words, known = self._split(text), self._known
        missing = set(words).difference(known)
        if len(known) + len(missing) > CACHED_PRETOKENS:
            known.clear()
            missing = set(words)
        for some in batched(missing, WORDS_AT_ONCE):
            known.update(self._encode_words(some))
        ids = b"".join(map(known.__getitem__, words))
        for word in missing:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return ids

    def _encode_words(self, words: tuple[str, ...]) -> Iterable[tuple[str, bytes]]:
        """Each word with its ids. All go to the model as one text, parted by a character that no piece holds."""
        ids = np.array(self._model.encode("\n".join([to_characters(w.encode()) for w in words])), "<u4")
        ends = np.flatnonzero(ids == self._unknown) * 4
        data = ids.tobytes()
        return zip(words, (data[start:end] for start, end in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(data)])))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self._token_bytes[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _coder(model: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(model, pattern)


def load_model(path: str) -> bytes:
    """Build the model from a rank file on the machine that plans the job."""
    with open(path, encoding="ascii") as lines:
        return build_model(parse_ranks(lines))


def encode_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids`` with the token ids of each whole text as little-endian 32-bit bytes.

    One row per input row, repeated rows included; NULL and empty texts give no ids; other columns are
    ignored whatever their names.
    """
    return _coded(docs, model, id_column, text_column, pattern, "ids binary", lambda coder, text, ids: (ids,))


def round_trip(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
               pattern: str = SPLIT_PATTERN, with_ids: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: a digest of each text's ids and of the bytes they
    decode to, to check a tokeniser without storing its output; ``with_ids`` adds ``ids``. Rows as for
    ``encode_documents``."""
    def digest(coder: ByteBpe, text: str, ids: bytes) -> tuple:
        digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()
        return len(ids) // 4, *digests, *[ids] * with_ids

    return _coded(docs, model, id_column, text_column, pattern,
                  "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids, digest)


def decode_documents(encoded: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """``doc_id, text`` from the output of ``encode_documents``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def step():
        coder = _coder(shared.value, SPLIT_PATTERN)
        return lambda part: pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([coder.decode(x.as_py() or b"").decode() for x in part.column(1)], pa.string())],
            names=["doc_id", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return map_texts(encoded.select(F.col(id_column).alias("doc_id"), "ids"), f"doc_id {kind}, text string", step, "ids")


def _coded(docs: DataFrame, model: bytes, id_column: str, text_column: str, pattern: str, columns: str, result) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def step():
        coder = _coder(shared.value, pattern)

        def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
            rows = [result(coder, text, coder.encode(text)) for text in part.column(1).to_pylist()]
            made = zip(*rows) if rows else [[]] * (len(names) - 1)
            return pa.RecordBatch.from_arrays([part.column(0), *(pa.array(list(c)) for c in made)], names=names)

        return on_slice

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")),
                     f"doc_id {kind}, {columns}", step)
