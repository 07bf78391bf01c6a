"""Encoding and token counts agree with the tokenizers library on every text."""

from __future__ import annotations

import hashlib
import os
import struct

import pytest
from tokenizers import Tokenizer

from staffline.llm.bpe import Merges
from staffline.llm.encoding import WordEncoder, build_encoder, decode_column, encode_column, encode_documents
from staffline.llm.lexicon import Lexicon, compile_lexicon
from staffline.llm.token_counts import PrefixCounter, token_counts

# Made-up texts with odd white space, special tokens, marks and long runs.
ODD = [None, "", "  \n\t ", "It's  a\n\n test ,, 12 34x", "a<|endoftext|>B <|startoftext|>", "ΑΣ ΣΑΣ é é İI\x1cx\x85y", "日本語テキスト 😀😀", "ab" * 3000, "don't've !!??   z "]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_lexicon_returns_the_ids_of_its_words_only(tmp_path):
    entries = [(b"nation", [1, 2]), (b"station", [3]), (b"stations", [4, 5, 6]), (b"a", [7])]
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert {w: lexicon.get(w) for w, _ in entries} == {w: struct.pack(f"<{len(i)}I", *i) for w, i in entries}
    assert [lexicon.get(w) for w in (b"", b"stat", b"nations", b"b")] == [None] * 4


def test_encoded_documents_match_the_library(spark, sf001):
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    found = {r.doc_id: r for r in encode_documents(spark, sf001).collect()}
    for doc in spark.read.parquet(sf001 + "/documents.parquet").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        row = found.pop(doc.doc_id)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert not found


@pytest.mark.parametrize("words", [0, 3])
def test_odd_texts_encode_alike_with_any_lexicon(spark, words):
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "n int, text string")
    encoder = build_encoder(docs, "text", _file("word_bpe_49k.json"), lexicon_words=words)
    encoded = docs.select("n", encode_column(spark, encoder, docs.text).alias("ids"))
    for row in encoded.select("n", "ids", decode_column(spark, encoder, encoded.ids).alias("back")).collect():
        ids = library.encode(ODD[row.n] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)
    assert WordEncoder(Merges.load(_file("word_bpe_49k.json"))).encode(None) == b""


def test_token_counts_match_the_library(spark, sf001):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    counter = PrefixCounter(Merges.load(_file("byte_bpe_50k.json")))
    for text in ODD:
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids)
    found = {r.doc_id: r for r in token_counts(spark, sf001).collect()}
    for doc in spark.read.parquet(sf001 + "/documents.parquet").collect():
        row, n = found[doc.doc_id], len(library.encode(doc.text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((doc.text or "").encode()), n, n > 1024)


def test_every_prefix_of_a_piece_is_counted_exactly():
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    counter = PrefixCounter(Merges.load(_file("byte_bpe_50k.json")))
    piece = " internationalisation"
    assert counter.prefix_counts(piece) == [len(library.encode(piece[:n]).ids) for n in range(len(piece) + 1)]
    text = "one two internationalisation four"
    for budget in range(9):
        cut = counter.fitting_bytes(text, budget)
        assert counter.count(text[:cut]) <= budget and (cut == len(text) or counter.count(text[: cut + 1]) > budget)


def test_a_text_over_its_budget_is_not_split_into_pieces_again():
    counter = PrefixCounter(Merges.load(_file("byte_bpe_50k.json")))
    text = "one two internationalisation <|endoftext|> four " * 50
    total, split, seen = counter.count(text), counter._split, []
    counter._split = lambda run: seen.append(run) or split(run)
    assert counter.measure(text, 100)[0] == total > 100
    assert sum(map(len, seen)) < 30
