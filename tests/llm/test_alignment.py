"""The alignment of two tokenizers against a plain version that walks over every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from staffline.llm import alignment
from staffline.llm.bpe import byte_alphabet, tokenizer_file

# Made-up texts: empty, blanks only, a special token as plain text, a space sign that one side changes, a long run.
ODD = [None, "", " ", "  \n\t ", "naïve <|endoftext|> text", "a▁b", "日本語 text, 12345!", "x" * 3000, "\n\n\nend ", "same words", "same words", "\x00\x01 ctrl"]


@pytest.fixture(scope="module")
def sides():
    a = tokenizers.Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain(texts, sides):
    """For each text (n_a, n_b, n_groups, n_links, n_best, count_sum, digest)."""
    a, b = sides
    byte = {c: i for i, c in enumerate(byte_alphabet())}
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        names = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if n.startswith("<0x") and len(n) == 6 else n.replace("▁", " ").encode() for n in names]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends = defaultdict(lambda: ([], []))
        for side, (ids, parts) in enumerate(((ids_a, bytes_a), (ids_b, bytes_b))):
            at = 0
            for i, part in zip(ids, parts):
                at += len(part)
                ends[at][side].append(i)
        links, groups, group = [], [], ([], [])
        for at in sorted(ends):
            group[0].extend(ends[at][0])
            group[1].extend(ends[at][1])
            if ends[at][0] and ends[at][1]:
                links += [(x, y) for x in ends[at][0] for y in ends[at][1]]
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
        counts.update(links)
        rows.append((ids_a, ids_b, groups, links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [
        (len(x), len(y), len(g), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest(g))
        for x, y, g, links in rows
    ]


def result(spark, folder):
    rows = alignment.aligned_tokens(spark, folder).orderBy("doc_id").collect()
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}


def test_odd_texts_equal_the_plain_version(spark, tmp_path, sides):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert result(spark, str(tmp_path)) == dict(enumerate(plain(ODD, sides)))


def test_all_documents_equal_the_plain_version(spark, sf01, sides):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    assert result(spark, sf01) == dict(zip([i for i, _ in rows], plain([t for _, t in rows], sides)))


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    assert result(spark, str(tmp_path)) == {}


def test_parts_hold_every_row_once():
    texts = ["a" * n for n in (3, 3, 30, 0, 5, 6, 10)] + [None]
    parts = [part.column(0).to_pylist() for part in alignment.in_parts(pa.record_batch({"text": texts}), 0, 10)]
    assert [t for part in parts for t in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= 10 for part in parts)
