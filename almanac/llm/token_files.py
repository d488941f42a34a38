"""Token-ID files: a corpus as blocks of entropy-coded token ids.

A folder holds two Parquet tables.  ``model`` is the frequency table that all
blocks share.  ``blocks`` has one row per block of whole documents, in
ascending doc_id order over its files: where the block starts in the stream of
all ids, the documents with their lengths, the coder's states (the checkpoint
from which the block is decoded on its own), the coded words and a checksum.

The coder is a static range asymmetric numeral system (Duda, 2013).  Each
block interleaves many coder states, id i going to state i mod lanes, so that
numpy codes a whole row of ids at a time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.common import whole_text
from almanac.storage import reliable_checkpoint

BLOCK_IDS = 1 << 18
LANES = 2048
BITS = 20  # frequencies add up to 2**BITS
LOW = np.uint64(1 << 31)  # states stay at or above this between ids


def _byte_letters() -> dict[int, str]:
    """How byte-level BPE spells each byte: printable Latin-1 characters stand
    for themselves, the other bytes for the characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Numbered(dict):
    """Numbers words from 0 as they are looked up; ``new`` lists the latest."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    Right for byte-level BPE tokenizers that lower-case texts, drop white
    space, and part letters, single digits and symbols from each other, so that
    a text's ids are those of its words in order.  Texts within Latin-1 are
    lower-cased and their full stops and commas set apart first, so that fewer
    distinct words remain.  Plain words go straight to the tokenizer's BPE
    model; texts that may hold special tokens are left to the tokenizer whole.
    """

    MOST_WORDS = 1_500_000
    _LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
    _PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
    _SPELLED = _byte_letters()

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark keeps all cores busy; threads of the tokenizer's own would only wait for each other
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = Numbered()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.first = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.symbol = np.zeros(1 << 16, bool)  # words that end in neither letter nor digit
        self.used = 0

    def _coded(self, word: str) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        if word.isascii() and word.isprintable():
            word = word.lower()
            pieces = [word] if word.isalpha() else self._PIECES.findall(word)
            return [t.id for piece in pieces for t in tokenize(piece)]
        if self._LETTERS.fullmatch(word):
            return [t.id for t in tokenize("".join(map(self._SPELLED.__getitem__, word.encode())))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        coded = list(map(self._coded, words))
        end = len(self.known)
        n, lengths = end - len(words), np.fromiter(map(len, coded), np.int64, len(coded))
        total = int(lengths.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while end > len(self.first):
            for name in ("first", "length", "symbol"):
                setattr(self, name, np.concatenate([getattr(self, name), np.zeros_like(getattr(self, name))]))
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(coded), np.uint32, total)
        self.first[n:end] = self.used + np.cumsum(lengths) - lengths
        self.length[n:end] = lengths
        self.symbol[n:end] = [w != "" and not w[-1].isalnum() for w in words]
        self.used += total

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        return at

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        text = text.replace("\n", " ").replace("\t", " ")
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            at = self._places(text.split(" "))
        else:
            text = text.lower()
            at = self._places(f"{text} ".replace(", ", " , ").replace(". ", " . ").split(" "))
            symbol = self.symbol[at]
            if (symbol[1:] & symbol[:-1]).any():  # a stop may belong to the symbols before it
                at = self._places(text.split(" "))
        lengths = self.length[at]
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1]) + np.repeat(self.first[at] - ends + lengths, lengths)]


_tokenizers: dict[str, WordTokenizer] = {}  # a worker keeps its words from task to task


def shared_frequencies(counts: dict[int, int], bits: int = BITS) -> np.ndarray:
    """Frequencies per id that add up to 2**bits, at least 1 for every id seen."""
    out = np.zeros(max(counts, default=0) + 1, np.int64)
    if not counts:
        return out
    if len(counts) > 1 << (bits - 1):
        raise ValueError(f"{len(counts)} distinct ids are too many for {bits} bits")
    ids = np.fromiter(counts, np.int64, len(counts))
    seen = np.fromiter(counts.values(), np.float64, len(counts))
    # every id gets 1; the rest is shared out by count
    spare = (1 << bits) - len(ids)
    out[ids] = 1 + np.floor(seen / seen.sum() * spare).astype(np.int64)
    out[ids[np.argmax(seen)]] += (1 << bits) - out.sum()
    return out


def encode_ids(ids: np.ndarray, freq: np.ndarray, lanes: int = LANES, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """``(states, words)`` for the ids, coded from the last row to the first."""
    freq = freq.astype(np.uint64)
    start = np.cumsum(freq) - freq
    lanes = max(1, min(lanes, len(ids)))
    states, out = np.full(lanes, LOW), []
    for row in range((len(ids) - 1) // lanes, -1, -1):
        now = ids[row * lanes : (row + 1) * lanes]
        f, x = freq[now], states[: len(now)]
        full = x >= f << np.uint64(63 - bits)
        out.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        states[: len(now)] = (whole << np.uint64(bits)) + (x - whole * f) + start[now]
    return states, np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")


def decode_ids(states: np.ndarray, words: np.ndarray, n: int, freq: np.ndarray, slots: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The ``n`` ids behind ``encode_ids``; ``slots`` repeats each id by its
    frequency."""
    freq = freq.astype(np.uint64)
    start = np.cumsum(freq) - freq
    states, lanes, at = states.copy(), len(states), 0
    ids, mask = np.empty(n, np.uint32), np.uint64((1 << bits) - 1)
    for row in range(-(-n // lanes) if n else 0):
        now = ids[row * lanes : (row + 1) * lanes]
        x = states[: len(now)]
        slot = x & mask
        now[:] = slots[slot]
        x = freq[now] * (x >> np.uint64(bits)) + slot - start[now]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << np.uint64(32)) | words[at : at + len(low)]
        at += len(low)
        states[: len(now)] = x
    return ids


def _plain_blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Documents in, blocks of their ids out, not yet entropy-coded."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    tokenizer = _tokenizers[path]
    part, docs, held, n = TaskContext.get().partitionId(), [], [], 0

    def block() -> pa.RecordBatch:
        lengths = [len(x) for x in held]
        flat = zstandard.compress(np.concatenate(held).astype("<u4").tobytes(), 1)
        return pa.RecordBatch.from_pydict(
            {"part": [part], "n_ids": [sum(lengths)], "doc_ids": [docs], "lengths": [lengths], "ids": [flat]}, _PLAIN
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(tokenizer.encode(text.as_py()), np.uint32(end_id))
            docs.append(doc_id)
            held.append(ids)
            n += len(ids)
            if n >= BLOCK_IDS:
                yield block()
                docs, held, n = [], [], 0
    if docs:
        yield block()


_PLAIN = pa.schema([
    ("part", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()),
])
_PLAIN_SQL = "part int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
_CODED_SQL = "start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, states binary, words binary, crc32 bigint"


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            seen = np.bincount(np.frombuffer(zstandard.decompress(ids.as_py()), "<u4"))
            if len(seen) > len(total):
                total, seen = seen, total
            total[: len(seen)] += seen
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": found, "n": total[found]})


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text and write the files to ``folder``, which must
    not exist yet.  ``end_id`` closes each document.

    NULL counts as the empty text.  Rows with equal doc_ids stay separate
    documents, in no fixed order.  Only doc_id and text are read.  An empty
    table gives files without blocks.
    """
    texts = documents.select("doc_id", whole_text().alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    blocks = reliable_checkpoint(
        ordered.mapInArrow(lambda batches: _plain_blocks(batches, tokenizer_path, end_id), _PLAIN_SQL)
    )
    # bounded by the vocabulary and by the number of tasks
    model = blocks.select("ids").mapInArrow(_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    freq = shared_frequencies({r.id: r.n for r in model.collect()})
    sizes = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    starts, at = {}, 0
    for part in sorted(sizes):
        starts[part], at = at, at + sizes[part]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = None
        for batch in batches:
            for row in batch.to_pylist():
                start = starts[row["part"]] if start is None else start
                raw = zstandard.decompress(row["ids"])
                states, words = encode_ids(np.frombuffer(raw, "<u4"), freq)
                yield pa.RecordBatch.from_pydict({
                    "start": [start], "n_ids": [row["n_ids"]], "doc_ids": [row["doc_ids"]], "lengths": [row["lengths"]],
                    "states": [states.astype("<u8").tobytes()], "words": [words.tobytes()], "crc32": [zlib.crc32(raw)],
                })
                start += row["n_ids"]

    seen = np.flatnonzero(freq)
    spark = documents.sparkSession
    rows = [(int(i), int(freq[i])) for i in seen]
    spark.createDataFrame(rows, "id bigint, frequency bigint").coalesce(1).write.parquet(f"{folder}/model")
    blocks.mapInArrow(code, _CODED_SQL).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: one row per document with ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids`` (its ids as
    little-endian unsigned 32-bit integers).  Blocks are decoded in parallel;
    one whose checksum differs raises an error."""
    model = spark.read.parquet(f"{folder}/model").collect()
    freq = np.zeros(max((r.id for r in model), default=0) + 1, np.int64)
    for r in model:
        freq[r.id] = r.frequency

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
        for batch in batches:
            for row in batch.to_pylist():
                states, words = np.frombuffer(row["states"], "<u8"), np.frombuffer(row["words"], "<u4")
                raw = decode_ids(states, words, row["n_ids"], freq, slots).astype("<u4").tobytes()
                if zlib.crc32(raw) != row["crc32"]:
                    raise ValueError(f"the block at id {row['start']} is damaged")
                lengths = np.array(row["lengths"], np.int64)
                first = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + first, "n_tokens": lengths,
                    "ids": pa.array([raw[4 * a : 4 * (a + n)] for a, n in zip(first.tolist(), row["lengths"])], pa.binary()),
                })

    coded = spark.read.schema(_CODED_SQL).parquet(f"{folder}/blocks")
    return coded.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
