"""Encoding and decoding with SentencePiece's merge-type vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours
whose concatenation is a piece; the pair with the highest score, leftmost among
equals, is merged and its new neighbours join the agenda, until it is empty.
Characters without a piece become byte pieces.

No piece of such a vocabulary goes on after a space that follows another
character, so merges never cross the start of a word, and a word's ids are
worked out once and remembered.  Each batch's new words, and its texts that
aren't made of single words, are also encoded by the sentencepiece library, and
its decoder turns every document's ids back into text; a difference stops the job.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from strata.llm.words import Irregular, WordMemory

_SPACE = "▁"


class Codec:
    """Encodes and decodes with the vocabulary of a serialized model, adding its begin and end ids."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(map(library.is_unused, ids)) or not all(map(library.is_byte, self.bytes)):
            raise ValueError("the vocabulary must have byte pieces and no unused ones")
        if any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that go on after a space")
        if any("\n" in piece for piece in self.ids):
            raise ValueError("the vocabulary has pieces with line ends")
        if library.normalize(" ﬁ  x ") != f"{_SPACE * 2}ﬁ{_SPACE * 2}x{_SPACE}":
            raise ValueError("the model must keep texts as they are, but for one space put before them")
        self.words = WordMemory(self._word)
        self.new: dict[str, list[int]] = {}
        self.whole: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already marked, by the agenda of neighbouring pairs."""
        scores, parts = self.scores, list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(scores[pair], i, i + 1, pair) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[right], after[left] = -1, (end := after[right])
            if end < len(parts):
                before[end] = left
                if (wider := pair + parts[end]) in scores:
                    heappush(agenda, (scores[wider], left, end, wider))
            if (start := before[left]) >= 0 and (wider := parts[start] + pair) in scores:
                heappush(agenda, (scores[wider], start, left, wider))
        out = []
        for part in filter(None, parts):
            if (one := self.ids.get(part)) is not None:
                out.append(one)
            else:
                out += [self.bytes[b] for b in part.encode()]
        return out

    def _word(self, word: str) -> bytes:
        if not word:
            raise Irregular
        self.new[word] = ids = self.merge(word if word[0] == "\n" else _SPACE + word)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Begin id, the text's ids and end id, as little-endian unsigned 32-bit integers."""
        begin, end = (np.uint32(i).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        if not text:
            return begin + end
        try:
            if " \n" in text or text[0] == "\n" or _SPACE in text:
                raise Irregular
            return begin + b"".join(map(self.words.__getitem__, text.replace("\n", " \n").split(" "))) + end
        except Irregular:  # runs of spaces, which may have pieces of their own
            parts = re.findall(f"{_SPACE}*[^{_SPACE}]*", _SPACE + text.replace(" ", _SPACE))
            self.whole[text] = ids = [i for part in parts for i in self.merge(part)]
            return begin + np.array(ids, "<u4").tobytes() + end

    def check_new(self) -> None:
        """Compare the new words and the texts encoded as a whole since the last call with the library's encoding of them."""
        new, self.new = self.new, {}
        space = self.merge(_SPACE)
        for (word, own), ids in zip(new.items(), self.library.encode(list(new), num_threads=1)):
            if (space + own if word[0] == "\n" else own) != ids:
                raise ValueError(f"the library encodes {word!r} as {ids}, not {own}")
        whole, self.whole = self.whole, {}
        for text, own in whole.items():
            if self.library.encode(text) != own:
                raise ValueError(f"the library encodes {text[:200]!r} with other ids")

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


_codecs: dict[bytes, Codec] = {}


def _coded(batches, model: bytes):
    codec = _codecs.get(model) or _codecs.setdefault(model, Codec(model))
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows = batch.slice(at, 512)
            texts = [t or "" for t in rows.column("text").to_pylist()]
            ids = [codec.encode(t) for t in texts]
            codec.check_new()
            decoded = [codec.decode(i) for i in ids]
            if wrong := [t for t, d in zip(texts, decoded) if t != d and _SPACE not in t]:
                raise ValueError(f"decoding gives another text than {wrong[0][:200]!r}")
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             names=["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """(doc_id, ids, decoded) for each row of `docs` (doc_id, text); other columns are left out.

    ids: the whole text's ids with begin and end id, as little-endian unsigned
    32-bit integers.  decoded: the text that the ids stand for.  A null text
    counts as empty.  The model file is read where the job is started and goes
    to the executors with the job.
    """
    model = Path(model_file).read_bytes()
    docs = docs.selectExpr("doc_id", "text")
    return docs.mapInArrow(lambda batches: _coded(batches, model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
