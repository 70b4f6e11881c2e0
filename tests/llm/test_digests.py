"""The digests that the corpus jobs report, against plain Python on a folder's documents."""

import hashlib
import os

import numpy as np
import pytest

from pitchcast.llm import bpe, passages


@pytest.fixture
def documents(spark, tmp_path):
    text = "Some words, one's 12345 and more; " * 9
    rows = [(1, text), (2, None), (3, ""), (4, "x" + text), (5, "é  <|endoftext|>\n\n a\r")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    return str(tmp_path), {i: t or "" for i, t in rows}


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_encoding_digests(spark, documents):
    from tokenizers import Tokenizer
    folder, rows = documents
    known = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    want = set()
    for i, text in rows.items():
        ids = known.encode(text, add_special_tokens=False).ids
        decoded = known.decode(ids, skip_special_tokens=False)
        want.add((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode())))
    assert {tuple(r) for r in bpe.encoding_digests(spark, folder).collect()} == want


def test_passage_digests(spark, documents):
    folder, rows = documents
    found = {r[0]: tuple(r)[1:] for r in passages.remove_repeated_passages(spark, folder).collect()}
    for i, text in rows.items():
        data = text.encode()
        want = (len(data), 0, 0, sha(data))
        if i == 4:
            want = (len(data), len(data) - 1, 1, sha(b"x"))
        assert found[i] == want
