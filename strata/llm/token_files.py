"""Token ids in compressed binary files, written in document order and read in parallel.

Ids are coded with range asymmetric numeral systems against one static table of
frequencies, counted over the whole corpus and shared by all files.  Blocks of
whole documents are coded independently.  Inside a block many coders run side by
side, each taking every n-th id, so both directions work on whole vectors.

Files are a folder of two Parquet tables, which any store that Spark reaches can
hold: `table` (id, frequency) and `blocks` (part, seq, start, doc_ids, lengths,
block).  The bytes of a block:

    4 bytes   magic "rTOK"
    u32 x 5   ids, coders, table bits, words, checkpoints
    per checkpoint: u32 step, u32 words left, u32 CRC-32 of the ids up to the next, u64 x coders
    u32 x words

Decoding can begin at any checkpoint, which holds the state of every coder.
"""

from __future__ import annotations

from itertools import chain
from pathlib import Path
from struct import pack, unpack_from
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.staging import staged
from strata.llm.words import Irregular, WordMemory, byte_letters

_MAGIC = b"rTOK"
_CODERS = 512
_STEPS = 128
_BLOCK_IDS = 1 << 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies of all ids that occur, scaled to a power of two; every id keeps at least one."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order].astype(np.float64)
        self.bits = max(12, int(len(ids)).bit_length() + 2)
        scaled = 1 + np.floor(counts * (((1 << self.bits) - len(ids)) / max(counts.sum(), 1))).astype(np.int64)
        if len(ids):
            scaled[counts.argmax()] += (1 << self.bits) - scaled.sum()
        self.ids, self.frequency = ids.astype(np.uint32), scaled.astype(np.uint64)
        self.first = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(ids), dtype=np.uint32), scaled)
        self.place = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint32)
        self.place[ids] = np.arange(len(ids))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The bytes of one block; every id must be in the table."""
    symbols, bits = table.place[ids], np.uint64(table.bits)
    states, words, marks = np.full(_CODERS, _LOW), [], []
    n_words = 0
    for step in range(-(-len(ids) // _CODERS) - 1, -1, -1):
        part = symbols[step * _CODERS:(step + 1) * _CODERS]
        frequency, state = table.frequency[part], states[:len(part)]
        full = state >= frequency << (np.uint64(63) - bits)
        words.append(state[full].astype(np.uint32))
        n_words += len(words[-1])
        state[full] >>= _WORD
        whole, rest = np.divmod(state, frequency)
        state[:] = (whole << bits) + rest + table.first[part]
        if step % _STEPS == 0:
            segment = ids[step * _CODERS:(step + _STEPS) * _CODERS]
            marks.append(pack("<3I", step, n_words, crc32(segment.astype("<u4").tobytes())) + states.astype("<u8").tobytes())
    head = _MAGIC + pack("<5I", len(ids), _CODERS, table.bits, n_words, len(marks))
    return b"".join([head, *reversed(marks), *(w.astype("<u4").tobytes() for w in words)])


def decode_block(block: bytes, table: FrequencyTable, segment: int | None = None) -> np.ndarray:
    """Ids of a block, or of the segment that follows one of its checkpoints; a wrong checksum is an error."""
    n_ids, coders, bits, n_words, n_marks = unpack_from("<5I", block, 4)
    if block[:4] != _MAGIC or bits != table.bits:
        raise ValueError("not a block coded with this table")
    size = 12 + 8 * coders
    words = np.frombuffer(block, "<u4", n_words, 24 + n_marks * size)
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    out = np.empty(n_ids, np.uint32)
    chosen = range(n_marks) if segment is None else [segment]
    for mark in chosen:
        step, left, checksum = unpack_from("<3I", block, 24 + mark * size)
        states = np.frombuffer(block, "<u8", coders, 36 + mark * size).copy()
        begin, end = step * coders, min(n_ids, (step + _STEPS) * coders)
        for at in range(begin, end, coders):
            state = states[:min(coders, end - at)]
            slot = state & mask
            symbol = table.symbol[slot]
            out[at:at + len(state)] = table.ids[symbol]
            state[:] = table.frequency[symbol] * (state >> shift) + slot - table.first[symbol]
            empty = np.flatnonzero(state < _LOW)
            state[empty] = (state[empty] << _WORD) | words[left - len(empty):left]
            left -= len(empty)
        if crc32(out[begin:end].astype("<u4").tobytes()) != checksum:
            raise ValueError(f"checksum of segment {mark} differs")
        if segment is not None:
            return out[begin:end]
    return out


class WordEncoder:
    """Encodes texts with a byte-level vocabulary whose tokens never cross the start of a word.

    Its split pattern always cuts before a space that another character follows,
    before a line end between two words, and after a run of letters.  So texts
    made of such words are encoded word by word and remembered; a word of
    letters goes straight to the library's merge model.  Others, and texts that
    hold one of the vocabulary's added tokens, are encoded as a whole.
    """

    def __init__(self, tokenizer: str) -> None:
        self.library = Tokenizer.from_str(tokenizer)
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.letters = str.maketrans(byte_letters())
        self.after_space = WordMemory(lambda word: self._word(word, " ", self.after_space), 50_000_000)
        self.leading = WordMemory(lambda word: self._word(word, "", self.leading), 10_000_000)

    def _ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str, space: str, known: WordMemory) -> bytes:
        if word.isalpha():
            merged = self.library.model.tokenize((space + word).encode().decode("latin-1").translate(self.letters))
            return pack(f"<{len(merged)}I", *[token.id for token in merged])
        letters = next((i for i, letter in enumerate(word) if not letter.isalpha()), 0)
        if letters:
            return known[word[:letters]] + self.leading[word[letters:]]
        if word[:1] == "\n" and word[1:2] not in ("", "\n"):
            return self._ids("\n") + self.leading[word[1:]]
        if not word or any(map(str.isspace, word)):
            raise Irregular
        return self._ids(space + word)

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        try:
            if " \n" in text or any(map(text.__contains__, self.added)):
                raise Irregular
            first, *others = text.replace("\n", " \n").split(" ") if text[0] != "\n" else text[1:].replace("\n", " \n").split(" ")
            return self.leading[first if text[0] != "\n" else "\n" + first] + b"".join(map(self.after_space.__getitem__, others))
        except Irregular:
            return self._ids(text)


_encoders: dict[str, WordEncoder] = {}


def forget_words() -> None:
    """Free the words that this worker remembers; steps that encode no text needn't hold them beside their blocks."""
    _encoders.clear()


def _packed(batches, tokenizer: str, end_id: int):
    """Runs of whole documents, each with its ids and its place in the partition."""
    encode = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
    part, end = TaskContext.get().partitionId(), np.uint32(end_id).tobytes()
    seq = start = held = 0
    names, ids = [], []

    def out():
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([start], pa.int64()), pa.array([names], pa.list_(pa.int64())),
             pa.array([[len(i) // 4 for i in ids]], pa.list_(pa.int32())), pa.array([b"".join(ids)], pa.binary())],
            names=["part", "seq", "start", "doc_ids", "lengths", "ids"])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            names.append(doc_id)
            ids.append(encode(text.as_py() or "") + end)
            held += len(ids[-1]) // 4
            if held >= _BLOCK_IDS:
                yield out()
                seq, start, held, names, ids = seq + 1, start + held, 0, [], []
    if names:
        yield out()


def _counted(batches):
    total = np.zeros(0, dtype=np.int64)
    for ids in chain.from_iterable(batch.column("ids") for batch in batches):
        found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[:len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, tokenizer_file: str | Path, path: str, end_id: int = 0) -> None:
    """Write the ids of `docs` (doc_id: long, text) to the folder `path`, which must not exist yet.

    Documents come in ascending doc_id order, null first, and equal ids in the
    order of a hash of their texts.  A special token that a text spells out gets
    its own id, as the library gives it; `end_id` follows each document, also an
    empty or null one.  Other columns are left out.  The driver gets the id counts, as many as the vocabulary has,
    and one number for each partition.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    spark = docs.sparkSession
    order = ["doc_id", "_hash"]
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    packed = staged(ordered.select("doc_id", "text").mapInArrow(
        lambda b: _packed(b, tokenizer, end_id),
        "part int, seq int, start long, doc_ids array<long>, lengths array<int>, ids binary"), "token-runs")

    counts = packed.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("frequency"))
    counts.coalesce(1).write.parquet(f"{path}/table")
    table = spark.sparkContext.broadcast(_read_table(spark, path))

    sizes = packed.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [r.n for r in sizes])
    offsets = {r.part: int(n) for r, n in zip(sizes, before)}

    def coded(batches):
        forget_words()
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                start = row.column("start")[0].as_py() + offsets[row.column("part")[0].as_py()]
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), "<u4")
                yield pa.RecordBatch.from_arrays(
                    [row.column("part"), row.column("seq"), pa.array([start]), row.column("doc_ids"), row.column("lengths"),
                     pa.array([encode_block(ids, table.value)], pa.binary())],
                    names=["part", "seq", "start", "doc_ids", "lengths", "block"])

    packed.mapInArrow(coded, "part int, seq int, start long, doc_ids array<long>, lengths array<int>, block binary") \
        .write.parquet(f"{path}/blocks")


def _read_table(spark: SparkSession, path: str) -> FrequencyTable:
    rows = spark.read.schema("id long, frequency long").parquet(f"{path}/table").toArrow()
    return FrequencyTable(rows.column("id").to_numpy(), rows.column("frequency").to_numpy())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of each document in the folder: the ids before it, and its own as little-endian unsigned 32-bit integers."""
    table = spark.sparkContext.broadcast(_read_table(spark, path))

    def decoded(batches):
        forget_words()
        for one in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            for row in one.select(["start", "doc_ids", "lengths", "block"]).to_pylist():
                ids = decode_block(row["block"], table.value).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"]).tolist()
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + s for s in starts], pa.int64()),
                     pa.array([ids[4 * s:4 * e] for s, e in zip(starts, ends)], pa.binary())], names=["doc_id", "start", "ids"])

    blocks = spark.read.schema("start long, doc_ids array<long>, lengths array<int>, block binary").parquet(f"{path}/blocks")
    return blocks.mapInArrow(decoded, "doc_id long, start long, ids binary")
