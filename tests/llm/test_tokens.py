"""Byte-pair encoding and token files, against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from lumenfold.llm import bpe, token_files

# made-up texts: special tokens in plain text, odd white space, letters that change length in lower case
TEXTS = ["", None, "Hello, hello world's end.", "a<|endoftext|>b <|ENDOFTEXT|>", "x\x1cy z ǰ J̌ ́a",
         "ΣΑΣ. İ 12½ 漢字", "... ,, a., 3. 4,", "word " * 3000]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_encoding_and_decoding_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for row in bpe.encode_and_decode(df, definition).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_tokenizers_that_keep_white_space_are_refused():
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    with pytest.raises(ValueError, match="white space"):
        bpe.Bpe(definition)


def _small_tokenizer(unknown: str | None, fuse: bool = False, lower: bool = False) -> str:
    """A made-up tokenizer that tells capitals from small letters."""
    symbols = [*"aehlnoASN!", "he", "ll", "hell", "NA", "SA", "NASA", "ae"]
    merges = [("h", "e"), ("l", "l"), ("he", "ll"), ("N", "A"), ("S", "A"), ("NA", "SA"), ("a", "e")]
    if unknown:
        symbols.append(unknown)
    model = models.BPE(vocab={s: i for i, s in enumerate(symbols)}, merges=merges, unk_token=unknown, fuse_unk=fuse)
    library = Tokenizer(model)
    library.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    if lower:
        library.normalizer = normalizers.Lowercase()
    return library.to_str()


@pytest.mark.parametrize("definition", [
    _small_tokenizer(None), _small_tokenizer("<unk>"), _small_tokenizer("<unk>", fuse=True), _small_tokenizer("<unk>", lower=True)],
    ids=["drops unknown symbols", "unknown token", "one for several", "lower case"])
def test_other_tokenizers(spark, definition, tmp_path):
    library = Tokenizer.from_str(definition)
    texts = ["hello NASA nasa Hello", "axxe zz, a?e. ", "hell! HELL, é ñandú", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in bpe.encode_and_decode(df, definition).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    token_files.write_token_files(df, str(tmp_path / "ids"), definition, end_id=1)
    stored = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    assert [stored[i] for i in range(len(texts))] == [[*ids, 1] for ids in expected]


def test_packing_round_trips():
    rng = np.random.default_rng(5)
    for ids in ([], [0] * 1000, [1], rng.integers(0, 50_000, 10_001), rng.integers(0, 2, 999),
                [2**64 - 1, 0, 2**60, 2**60 - 1, 2**59], (2.0 ** rng.uniform(0, 63.9, 3000)).astype(np.uint64)):
        packed = token_files.pack_ids(np.array(ids, np.uint64))
        assert (token_files.unpack_ids(*packed, len(ids)) == np.array(ids, np.uint64)).all()


def test_files_hold_all_documents_in_order(spark, definition, tmp_path):
    library = Tokenizer.from_str(definition)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)][::-1], "doc_id bigint, text string").repartition(3)
    token_files.write_token_files(df, str(tmp_path / "ids"), definition, end_id=1)
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
