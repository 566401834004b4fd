"""Byte-level BPE encoding and decoding as streaming transducers.

Encoding rests on one property of a merge list: a sequence of tokens is the encoding
of its bytes exactly if every two neighbours are the encoding of their own bytes. So
the last token of each prefix follows from the bytes read so far, and a token is final
once every way to go on agrees on it. No token that covers later input can begin more
than ``MergeList.lookahead`` bytes (the longest token) back, so agreement within that
window is sufficient; all earlier bytes are emitted and forgotten. Memory depends on the
merge list, not on the length of the text's words.

Decoding maps ids to bytes and feeds them to an incremental UTF-8 decoder, which holds
back the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.sources.tables import Tables

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level tokenizers cut text into words before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# A single space between words always starts a word, so a text can be cut before it.
WORD_START = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
STRETCH = 1 << 16  # characters cut into words at once
# Encodings of words that a Python worker gathers before it forgets those not used since the last time.
REMEMBERED_WORDS = 150_000
ROWS = 1000  # texts turned into one Arrow batch
DECODE_STEP = 8192
NEVER = 1 << 62  # rank of neighbours that don't merge


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes of each token id."""
    spec = json.loads(tokenizer_json)
    alphabet = byte_alphabet()
    plain = {i: bytes(alphabet[c] for c in t if c in alphabet) for t, i in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class MergeList:
    """Vocabulary and merges of a byte-level BPE tokenizer file (JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()

        def as_bytes(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # By two neighbours' ids: how early they merge, and below that in one number what they become.
        self.merges = {}
        for rank, (a, b) in enumerate((as_bytes(a), as_bytes(b)) for a, b in pairs):
            self.merges[self.ids[a], self.ids[b]] = rank << 32 | self.ids[a + b]
        self.single = [self.ids.get(bytes([i])) for i in range(256)]
        self.lookahead = max(map(len, self.ids))
        endings: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                endings.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {end: tuple(sorted(n, reverse=True)) for end, n in endings.items()}
        self._fits: dict[tuple[bytes, bytes], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a short piece: apply the merges, lowest rank first, leftmost first."""
        ids, ranked = [self.single[b] for b in piece], self.merges.get
        if None in ids:
            raise ValueError("the vocabulary lacks a byte")
        pairs = [ranked(pair, NEVER) for pair in zip(ids, ids[1:])]
        while pairs and (first := min(pairs)) != NEVER:
            i, new = pairs.index(first), first & 0xFFFFFFFF
            ids[i : i + 2] = [new]
            del pairs[i]
            if i:
                pairs[i - 1] = ranked((ids[i - 1], new), NEVER)
            if i < len(pairs):
                pairs[i] = ranked((new, ids[i + 1]), NEVER)
        return ids

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left`` (empty: start of a word)."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > REMEMBERED_WORDS:
                self._fits.clear()
            known = self.merge(left + right) == [self.ids[x] for x in (left, right) if x]
            self._fits[left, right] = known
        return known


class WordEncoder:
    """Turns the bytes of one word into token ids; feed it pieces of any length."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.held = b""
        self.last: dict[int, bytes] = {0: b""}  # by position in ``held``: the token that ends there

    def _last_token(self, end: int) -> bytes:
        """The last token of the first ``end`` held bytes; at 0, the last one emitted."""
        token = self.last.get(end)
        if token is not None:
            return token
        held, ids = self.held, self.merges.ids
        for n in self.merges.lengths.get(held[end - 3 : end] if end > 2 else b"", (2, 1)):
            if n <= end and (token := held[end - n : end]) in ids:
                if self.merges.fits(self._last_token(end - n), token):
                    self.last[end] = token
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def _emit(self, end: int) -> list[int]:
        out, at = [], end
        while at:
            token = self._last_token(at)
            out.append(self.merges.ids[token])
            at -= len(token)
        if end < len(self.held):
            self.last = {k - end: token for k, token in self.last.items() if k >= end}
        else:
            self.last = {0: self.last[end]}
        self.held = self.held[end:]
        return out[::-1]

    def feed(self, data: bytes) -> list[int]:
        """Take more bytes; return the ids that no later byte can change."""
        out: list[int] = []
        step = self.merges.lookahead
        for i in range(0, len(data), step):
            known = len(self.held)
            self.held += data[i : i + step]
            for end in range(known + 1, len(self.held) + 1):
                self._last_token(end)
            open_ends = set(range(max(0, len(self.held) - step + 1), len(self.held) + 1))
            while len(open_ends) > 1:
                end = max(open_ends)
                open_ends.remove(end)
                open_ends.add(end - len(self.last[end]))
            out += self._emit(open_ends.pop())
        return out

    def finish(self, data: bytes = b"") -> list[int]:
        """The remaining ids, after at most ``lookahead`` last bytes."""
        self.held += data
        return self._emit(len(self.held))


class Encoder:
    """Encodes texts as int32 ids; remembers the encodings of frequent words."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        names = sorted(merges.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def _word(self, word: str) -> bytes:
        """Words shorter than the lookahead end before anything could be emitted: merge them whole."""
        piece = word.encode()
        if len(piece) <= self.merges.lookahead:
            return array("i", self.merges.merge(piece)).tobytes()
        encoder = WordEncoder(self.merges)
        return array("i", encoder.feed(piece) + encoder.finish()).tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        """Encode a text without special tokens, stretch by stretch."""
        start = 0
        while start < len(text):
            cut = WORD_START.search(text, start + STRETCH) if len(text) - start > STRETCH else None
            stop = cut.start() if cut else len(text)
            words = WORDS.findall(text, start, stop)
            known, older = self.known, self.older
            found = list(map(known.get, words))
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    found[i] = ids = known.get(word) or older.get(word) or self._word(word)
                    if len(word) < 64:
                        known[word] = ids
            if len(known) > REMEMBERED_WORDS:
                self.known, self.older = {}, known
            yield b"".join(found)
            start = stop

    def encode(self, text: str) -> np.ndarray:
        parts = self.special.split(text) if self.special else [text]
        special = self.merges.special
        return np.frombuffer(
            b"".join(array("i", [special[x]]).tobytes() if x in special else b"".join(self._plain(x)) for x in parts), np.int32
        )


def decode_ids(ids: list[int], bytes_of: dict[int, bytes]) -> str:
    """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    steps = range(0, len(ids), DECODE_STEP)
    text = [machine.decode(b"".join([bytes_of[i] for i in ids[k : k + DECODE_STEP]])) for k in steps]
    return "".join(text) + machine.decode(b"", True)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(MergeList(tokenizer_json))


class Step(NamedTuple):
    """A column ``out`` (replaced if there) that ``convert`` computes from ``col``, batch by batch."""

    col: str
    out: str
    kind: T.DataType
    convert: Callable[[pa.Array], pa.Array]


def _mapped(df: DataFrame, *steps: Step) -> DataFrame:
    """``df`` after ``steps``, all taken by one Python worker for each task."""
    fields, places = df.schema.fields, []
    for step in steps:
        places.append([f.name for f in fields].index(step.col))
        fields = [*(f for f in fields if f.name != step.out), T.StructField(step.out, step.kind)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            names, arrays = batch.schema.names, batch.columns
            for step, at in zip(steps, places, strict=True):
                made = step.convert(arrays[at])
                kept = [i for i, name in enumerate(names) if name != step.out]
                names, arrays = [*(names[i] for i in kept), step.out], [*(arrays[i] for i in kept), made]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, T.StructType(fields))


def _shared(df: DataFrame, tokenizer_path: str) -> Broadcast[str]:
    """The tokenizer file, read here and sent to the tasks; it is a few MB whatever the data."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _encoding(shared: Broadcast[str], text_col: str, ids_col: str) -> Step:
    def convert(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        ends, parts = [0], []
        for text in texts:
            parts.append(encoder.encode(text.as_py() or ""))
            ends.append(ends[-1] + len(parts[-1]))
        values = np.concatenate([np.empty(0, np.int32), *parts])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return Step(text_col, ids_col, T.ArrayType(T.IntegerType()), convert)


def _decoding(shared: Broadcast[str], ids_col: str, text_col: str) -> Step:
    def convert(ids: pa.Array) -> pa.Array:
        bytes_of = token_bytes(shared.value)
        return pa.array([None if x is None else decode_ids(x, bytes_of) for x in _lists(ids)], pa.string())

    return Step(ids_col, text_col, T.StringType(), convert)


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "input_ids") -> DataFrame:
    """Add ``ids_col`` (array<int>): the token ids of the whole text.

    Null and empty texts have no ids. Strings of special tokens in a text become those
    tokens. All other columns stay.
    """
    return _mapped(df, _encoding(_shared(df, tokenizer_path), text_col, ids_col))


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "input_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text of ``ids_col``, special tokens included; null for null ids."""
    return _mapped(df, _decoding(_shared(df, tokenizer_path), ids_col, text_col))


def encode_and_decode(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "input_ids", decoded_col: str = "decoded"
) -> DataFrame:
    """``decode`` of ``encode``, in one pass.

    One after the other, they would keep two Python workers for each task, and Spark holds
    on to workers, with their tokenizer tables, while later jobs run.
    """
    shared = _shared(df, tokenizer_path)
    return _mapped(df, _encoding(shared, text_col, ids_col), _decoding(shared, ids_col, decoded_col))


def _lists(ids: pa.Array) -> Iterator[list[int] | None]:
    for x in ids:
        yield x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else None


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = Tables(spark, base_dir).documents.select("doc_id", "text")
    done = encode_and_decode(docs, path)
    return done.select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("input_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
