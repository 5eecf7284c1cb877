"""Encoding of texts into SentencePiece ids that know where in the text they came from, and decoding.

A text is first normalised as its model says: at each position the longest entry of the model's compiled
character map is replaced, spaces become visible marks, and one mark goes in front.  Every normalised
byte keeps the range of original bytes that it stands for.  The model then splits the normalised text, and
each piece is projected back to its range of the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from textmod.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁".encode()
#: Results are handed on after this many pieces; a longer text goes alone.
BATCH_PIECES = 1 << 20


def model_path(path: str | None = None) -> str:
    """``path``, or the default model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def character_map(compiled: bytes) -> dict[str, bytes]:
    """The entries of a compiled character map: what is replaced, and by what.

    The map is the size of a trie in bytes, the trie, and NUL-terminated replacements.  The trie is a double array of
    32-bit units: the low byte is the label, bit 8 says that an entry ends here, bits 10 and up lead to the
    children (in steps of 256 if bit 9 is set), and the unit of an ended entry holds its replacement's place."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, replacements = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]

    def children(at: np.ndarray) -> np.ndarray:
        return at ^ ((units[at] >> 10) << np.where(units[at] & 512, 8, 0))

    entries, labels = {}, np.arange(1, 256)
    nodes, names = children(np.array([0])), [b""]
    while len(names):  # a level of the trie at a time
        places = nodes[:, None] ^ labels
        inside = places < len(units)
        found = inside & ((units[np.where(inside, places, 0)] & 0x800000FF) == labels)
        parents, columns = np.nonzero(found)
        reached = places[parents, columns]
        names = [names[p] + bytes([labels[c]]) for p, c in zip(parents, columns)]
        nodes = children(reached) if len(reached) else reached
        for i in np.flatnonzero(units[reached] & 256):
            start = int(units[nodes[i]] & 0x7FFFFFFF)
            entries[names[i].decode()] = replacements[start:replacements.index(b"\0", start)]
    return entries


def _starts(entries: dict[str, bytes]) -> str:
    """A pattern for the places at which an entry may begin, judged by one or two characters."""
    def any_of(characters: set[str]) -> str:
        return "[" + "".join(map(re.escape, sorted(characters))) + "]"

    alone = {e for e in entries if len(e) == 1}
    after: dict[str, set[str]] = {}
    for e in entries:
        if len(e) > 1 and e[0] not in alone:
            after.setdefault(e[0], set()).add(e[1])
    followers: dict[frozenset[str], set[str]] = {}
    for first, second in after.items():
        followers.setdefault(frozenset(second), set()).add(first)
    return "|".join([any_of(alone)] * bool(alone) + [f"{any_of(f)}(?={any_of(set(s))})" for s, f in followers.items()])


class Normaliser:
    """Rewrites texts by a model's rules; ``symbols`` are texts that stay as they are."""

    def __init__(self, rules, symbols: list[str] = ()):
        self._entries = character_map(rules.precompiled_charsmap)
        self._trim, self._escape, self._prefix = rules.remove_extra_whitespaces, rules.escape_whitespaces, rules.add_dummy_prefix
        self._longest: dict[str, int] = {}
        for e in self._entries:
            self._longest[e[0]] = max(len(e), self._longest.get(e[0], 0))
        kept = "|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        starts = _starts(self._entries)
        self._places = re.compile(f"(?P<kept>{kept or '(?!)'})|{starts}") if starts else None

    def _replaced(self, text: str) -> Iterator[tuple[str | bytes, int]]:
        """Stretches that stay, as text, and replacements, with the length of what they replace."""
        done = at = 0
        while place := self._places and self._places.search(text, at):
            start = at = place.start()
            if place["kept"]:
                at = place.end()
                continue
            lengths = range(self._longest[text[start]], 0, -1)
            length = next((n for n in lengths if start + n <= len(text) and text[start:start + n] in self._entries), 0)
            at += max(1, length)
            if length:
                yield text[done:start], 0
                yield self._entries[text[start:at]], len(text[start:at].encode())
                done = at
        yield text[done:], 0

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes the start and end of its original bytes."""
        parts, starts, ends, at = [], [], [], 0
        for part, replaces in self._replaced(text):
            raw = part if replaces else part.encode()
            own = np.arange(at, at + len(raw))
            at += replaces or len(raw)
            parts.append(raw)
            starts.append(np.full(len(raw), at - replaces) if replaces else own)
            ends.append(np.full(len(raw), at) if replaces else own + 1)
        raw, start, end = b"".join(parts), np.concatenate(starts), np.concatenate(ends)
        is_space = np.frombuffer(raw, np.uint8) == 32
        if self._trim:
            keep = ~(is_space & np.concatenate([[True], is_space[:-1]])[:len(is_space)])
            raw, start, end, is_space = np.frombuffer(raw, np.uint8)[keep].tobytes(), start[keep], end[keep], is_space[keep]
        if self._prefix and raw:
            raw = b" " + raw
            start, end, is_space = np.insert(start, 0, start[0]), np.insert(end, 0, start[0]), np.insert(is_space, 0, True)
        space = b" "
        if self._escape:
            space, width = SPACE_MARK, np.where(is_space, len(SPACE_MARK), 1)
            raw, start, end = raw.replace(b" ", space), np.repeat(start, width), np.repeat(end, width)
        if self._trim:
            while raw.endswith(space):
                raw = raw[:-len(space)]
        return raw, start[:len(raw)], end[:len(raw)]


class PieceEncoder:
    """A SentencePiece model whose pieces know their place in the text."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            content = f.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: models that mark spaces behind words are not supported")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._normalise = Normaliser(model.normalizer_spec, [p.piece for p in model.pieces if p.type == kinds.USER_DEFINED])
        self._length = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        self._whole = SentencePieceProcessor(model_proto=content)
        # The same pieces without rules of their own, for texts that are normalised already.
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec(
            add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
        self._splitter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``text``, and where the bytes of each piece start and end in its UTF-8 form."""
        normal, start, end = self._normalise(text)
        ids = np.array(self._splitter.encode(normal.decode()), dtype=np.int32)
        if not len(ids):
            return ids, ids, ids
        lengths = self._length[ids]
        if (ids == self._splitter.unk_id()).any():  # only the piece itself tells how much is unknown
            lengths = np.array([length if i != self._splitter.unk_id() else len(piece.encode()) for i, length, piece in
                                zip(ids, lengths, self._splitter.encode(normal.decode(), out_type=str))])
        last = np.cumsum(lengths)
        return ids, start[last - lengths].astype(np.int32), end[last - 1].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self._whole.decode(ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and model file."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """``doc_id, ids, starts, ends`` for every row: the ids of the text's pieces, as the sentencepiece library
    gives them, and the bytes of the text that each piece covers.

    Pieces that share a character share its bytes; the mark that a model puts in front covers none.
    Null texts count as empty and have no pieces.  Repeated rows come back as often as they occur, other columns are
    ignored, and an empty table gives an empty result."""
    path = model_path(model)
    lists = pa.list_(pa.int32())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(owners: list, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            offsets = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c), pa.int32()), type=lists) for c in zip(*found)]
            return pa.RecordBatch.from_arrays([pa.array(owners, kind), *columns], ["doc_id", "ids", "starts", "ends"])

        for batch in batches:
            owners, found, pieces, kind = [], [], 0, batch.schema.types[0]
            for owner, content in zip(batch.column(0), batch.column(1)):
                owners.append(owner.as_py())
                found.append(encoder(path).encode(content.as_py() or ""))
                pieces += len(found[-1][0])
                if pieces >= BATCH_PIECES:
                    yield result(owners, found)
                    owners, found, pieces = [], [], 0
            if owners:
                yield result(owners, found)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decoded(ids: Column, model: str | None = None) -> Column:
    """The text that a list of ids stands for."""
    path = model_path(model)

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series([encoder(path).decode(x.tolist()) for x in lists], dtype=object)

    return decode(ids)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of pieces, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decoded(F.col("ids")), 256).alias("decoded_sha256"))
