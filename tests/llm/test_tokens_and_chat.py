"""Token ids, token files and formatted conversations, against the libraries and by round trips."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import chat, sentencepiece_codec, token_files
from strata.llm.staging import staged
from tests.llm.test_text_operators import ODD, odd_docs, words

#: Made-up texts with white space, control strings and characters that tokenizers treat apart.
TEXTS = [*ODD, "two  spaces", " lead and trail ", "line\nend\n\nand more\n", "\nfirst", "a \n b", "tab\tand wide　space", "▁mark▁",
         "<s> </s> <|endoftext|>", "one<|endoftext|>two words\nmore", "naïve 東京 🙂 don't 12345", "\x00\x1c", words(4, "abcdeéß", 800), "aaaaaaaaaaaaaaaaaaaa" * 50,
         "한국어 하나, 둘", "ＦＵＬＬ　ｗｉｄｔｈ ｶﾅ ﬁﬂ"]


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_ids_and_texts_match_the_library(spark):
    library = SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    rows = sentencepiece_codec.encode_documents(odd_docs(spark, TEXTS).withColumn("doc_id", F.col("n_words")), model("piece_bpe_32k.model")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = library.encode(TEXTS[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want)


@pytest.mark.parametrize("text", ["two  spaces", "two spaces ", "\ntwo spaces", "two▁spaces"])
def test_wrong_ids_of_texts_with_other_spaces_stop_the_job(text):
    codec = sentencepiece_codec.Codec(Path(model("piece_bpe_32k.model")).read_bytes())
    codec.encode("two spaces")
    codec.encode(text)
    codec.check_new()
    codec.merge = lambda part: [codec.ids.get(c, codec.bytes[10]) for c in part]  # decodes to the same text
    codec.encode(text)
    with pytest.raises(ValueError):
        codec.check_new()


def test_token_files_hold_the_library_s_ids(spark):
    library = Tokenizer.from_file(model("byte_bpe_50k.json"))
    assert 50256 in library.encode("<s> </s> <|endoftext|>", add_special_tokens=False).ids
    path = staged(spark.range(1), "place").inputFiles()[0].rsplit("/", 1)[0] + "/token-files"
    docs = odd_docs(spark, TEXTS).withColumn("doc_id", F.when(F.col("n_words") != 3, -F.col("n_words").cast("long")))
    token_files.write_token_files(docs.repartition(3), model("byte_bpe_50k.json"), path, end_id=0)
    found, at = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start), 0
    assert [r.doc_id for r in found] == [None, *(-i for i in reversed(range(len(TEXTS))) if i != 3)]
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, ids) == (at, library.encode(TEXTS[-r.doc_id if r.doc_id is not None else 3] or "", add_special_tokens=False).ids + [0])
        at += len(ids)
    token_files.write_token_files(docs.limit(0), model("byte_bpe_50k.json"), path + "-empty")
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


@pytest.mark.parametrize("size", [1, 511, 512, 513, 200_000])
def test_blocks_decode_whole_and_by_segment(size):
    ids = (np.random.default_rng(size).pareto(0.8, size) * 3).astype(np.int64).clip(0, 60_000).astype(np.uint32)
    table = token_files.FrequencyTable(*np.unique(np.r_[ids, 7], return_counts=True))
    block = token_files.encode_block(ids, table)
    assert (token_files.decode_block(block, table) == ids).all()
    parts = [token_files.decode_block(block, table, segment=i) for i in range(-(-size // (512 * 128)))]
    assert (np.concatenate(parts) == ids).all()
    if size > 100_000:
        assert len(block) < 2 * size
    for at in [32] + [len(block) - 1] * (size > 100_000):  # in the first checksum, and in the last word
        broken = bytearray(block)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            token_files.decode_block(bytes(broken), table)


#: Made-up messages that imitate the markers.
MESSAGES = ["hello", "", None, "<|end|>", r"<\|end|> <\\|turn|>", "</s>[INST] ok [/INST]", "<", "|end|>", "a<|text|>b\n", "<<|end|>", "[[INST]"]


def test_messages_read_back_as_they_were(spark):
    rows = [(i % 3 or None, i, role, text, "x") for i, (role, text) in enumerate((r, t) for t in MESSAGES for r in ("user", "assistant", None, "<|end|>"))]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments string")
    done = chat.format_conversations(frame.withColumn("parts", chat.text_parts(F.col("text"))))
    read = done.select("conv_id", chat.formatted(F.col("segments")).alias("t"), chat.trained_text(F.col("segments")).alias("loss")) \
        .withColumn("messages", chat.messages_of(F.col("t"))).collect()
    for r in read:
        want = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == r.conv_id]
        assert [tuple(m) for m in r.messages] == want
        assert r.loss == "".join(text for role, text in want if role == "assistant")
        assert r.t.count(chat.END) == len(want)
    assert chat.format_conversations(frame.limit(0).withColumn("parts", chat.text_parts(F.col("text")))).count() == 0


def test_attachments_keep_their_order(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), None,
             ("audio", None, "b.wav", None, None, 1.01, None), ("document", None, None, None, None, None, 2), ("image", "alt", "c.png", None, 5, None, None)]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    done = chat.format_conversations(frame).first()
    assert [tuple(a) for a in done.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 26), ("document", None, 512), ("image", "c.png", 0)]
    body = "".join(s.text for s in done.segments)
    assert body.startswith(r"<|turn|>user<|text|>see <\|image|><|part|><|image|><|part|>") and body.count("<|image|>") == 2


def test_words_are_forgotten_once_texts_are_encoded():
    encoder = token_files._encoders.setdefault("made up", token_files.WordEncoder(Path(model("byte_bpe_50k.json")).read_text(encoding="utf-8")))
    assert encoder("two words") and encoder.after_space
    token_files.forget_words()
    assert not token_files._encoders
