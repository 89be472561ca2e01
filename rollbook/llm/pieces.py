"""SentencePiece encoding and decoding with the tokenizers library.

``read_model`` parses a SentencePiece model file's protobuf; ``build`` makes an
equal tokenizer from it: the normaliser, the marker for spaces, unigram scores
or the merges that a BPE model's scores imply, and byte fallback.

No piece of a usual model holds a space marker after another character.  Where
that is so, texts can be parted before such markers without changing the
result.  A task then encodes each distinct part once, in multithreaded batches,
and joins the ids of each text's parts.  Parity is verified on the same parts:
the sentencepiece library encodes each of them too, its ids are the ones used,
and every text says whether both libraries agree on all its parts.  Other models
are encoded and compared on whole texts.

NULL and empty texts have no ids.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
#: Characters encoded in one call, and distinct parts remembered as checked.
CALL_CHARS, HELD_PARTS = 500_000, 800_000


class Model(NamedTuple):
    pieces: list[tuple[str, float, int]]  # text, score, kind
    kind: int
    charsmap: bytes
    dummy_prefix: bool
    strip_spaces: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at: at + size]
            at += size


def read_model(data: bytes) -> Model:
    pieces, kind, spec = [], UNIGRAM, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            kind = dict(_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            spec = dict(_fields(value))
    return Model(pieces, kind, spec.get(2, b""), bool(spec.get(3, 1)), bool(spec.get(4, 1)))


def parts_are_safe(model: Model) -> bool:
    return not any(re.search(f"[^{MARK}]{MARK}", text) for text, _, kind in model.pieces if kind in (NORMAL, USER))


def build(model: Model):
    """A tokenizers.Tokenizer with the model's ids."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    ids = {text: k for k, (text, _, _) in enumerate(model.pieces)}
    kinds = {kind for _, _, kind in model.pieces}
    unknown = next(k for k, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], unk_id=unknown, byte_fallback=BYTE in kinds)
    elif model.kind == BPE:
        merges = []
        for k, (text, score, kind) in enumerate(model.pieces):
            if kind == NORMAL:
                merges += [(-score, k, text[:c], text[c:]) for c in range(1, len(text)) if text[:c] in ids and text[c:] in ids]
        core = models.BPE(ids, [(a, b) for *_, a, b in sorted(merges)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=BYTE in kinds)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.strip_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    steps += [normalizers.Prepend(MARK)] if model.dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if parts_are_safe(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    user = [AddedToken(t, normalized=True) for t, _, kind in model.pieces if kind == USER]
    if user:
        tokenizer.add_tokens(user)
    space = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *space])
    return tokenizer


class Encoder:
    """Encodes lists of texts, checking the result against the sentencepiece library."""

    def __init__(self, data: bytes):
        import sentencepiece

        model = read_model(data)
        self.fast = build(model)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=data)
        # Parts stand alone only if the normaliser leaves them as they are.
        self.by_part = (
            parts_are_safe(model) and not model.charsmap and not model.strip_spaces and model.dummy_prefix
            and any(text == MARK for text, _, _ in model.pieces)
        )
        # A single space is a part only at the end of a text; no text of its own yields that.
        self.space = np.array([self.plain.piece_to_id(MARK)], np.int32).tobytes()
        self.part = re.compile(" *[^ ]+| +")
        self.known = {" ": self.space}  # ids of each part, as 32-bit integers
        self.differing: set[str] = set()
        self.lossy: set[str] = set()

    def _whole(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool]]:
        """Ids by the rebuilt tokenizer, whether the sentencepiece library agrees, and whether decoding restores the text.

        Where the two differ, the model's own library is right and its ids are taken.
        """
        ids = [e.ids for e in self.fast.encode_batch_fast(texts, add_special_tokens=False)]
        right = self.plain.encode(texts, num_threads=1)
        same = [a == b for a, b in zip(ids, right)]
        ids = [a if agreed else b for a, b, agreed in zip(ids, right, same)]
        back = [a == b for a, b in zip(self.fast.decode_batch(ids, skip_special_tokens=False), texts)]
        return [np.array(x, np.int32) for x in ids], same, back

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool]]:
        if not self.by_part:
            return self._whole(texts)
        if len(self.known) > HELD_PARTS:
            self.known = {" ": self.space}
        # The marker that starts a text is a space like any other, and so is one typed as such.
        parts = [self.part.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        new = list(set().union(*parts) - self.known.keys())
        for part, ids, same, back in zip(new, *self._whole([p[1:] for p in new])):
            self.known[part] = ids.tobytes()
            if not same:
                self.differing.add(part)
            if not back:
                self.lossy.add(part)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]
        return (
            ids,
            [not self.differing or self.differing.isdisjoint(p) for p in parts],
            [MARK not in t and (not self.lossy or self.lossy.isdisjoint(p)) for t, p in zip(texts, parts)],
        )


@lru_cache(maxsize=1)
def _encoder(data: bytes) -> Encoder:
    return Encoder(data)


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _calls(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= CALL_CHARS:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Encode the text of every row.

    ``agreed``: both libraries gave the same ids.  ``round_trip``: decoding the
    ids gives the text back.  Returns doc_id, n_tokens, ids, agreed, round_trip.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = str(threads), "true"
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for call in _calls(texts):
                ids, same, back = encoder.encode(texts[call])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[call], "n_tokens": [len(x) for x in ids],
                    "ids": ids, "agreed": same, "round_trip": back,
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids array<int>, agreed boolean, round_trip boolean"
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text from doc_id and ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fast = _encoder(shared.value).fast
        for batch in batches:
            ids = [[] if x is None else list(x) for x in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": fast.decode_batch(ids, skip_special_tokens=False)})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")
