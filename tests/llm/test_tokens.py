"""Token counts, the BPE codec and token files against the public tokenizer libraries."""

import base64
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import bpe_codec, token_counts, token_files
from marquee.llm.tokenizer_files import tokenizer_content

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts():
    letters = random.Random(4)
    alphabet = "ab  \n\t's'tr'ev'l l12!?é漢　\xa0🎉"
    made_up = ["".join(letters.choices(alphabet, k=n)) for n in (1, 2, 7, 50, 3000) for _ in range(20)]
    return ["", " ", "a" * 5000, "it's they're\r\n ", "x<|endoftext|>y <|endoftext|>", *made_up]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks_library():
    lines = tokenizer_content("byte_bpe_multi_50k.tiktoken").splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_counts_equal_the_library(library):
    texts = odd_texts()
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.token_counts(texts, tokenizer_content("byte_bpe_50k.json")).tolist() == want


def test_encoding_equals_the_library_and_edits_keep_it(ranks_library):
    texts, tokenizer = odd_texts(), tokenizer_content("byte_bpe_multi_50k.tiktoken")
    ids, counts = bpe_codec.encode(texts, tokenizer)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == list(map(ranks_library.encode_ordinary, texts))
    choose = random.Random(1)
    text = bpe_codec.EncodedText("one two  three's four\nfive six seven eight", tokenizer)
    for _ in range(60):
        start = choose.randrange(len(text.text) + 1)
        end = min(len(text.text), start + choose.randrange(6))
        text.replace(start, end, choose.choice(["", " ", "'s", "word é ", "\n\n", "12"]))
        text.append(choose.choice(["", " more", "'ll"]))
        assert text.ids() == ranks_library.encode_ordinary(text.text)


def write_documents(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")


def test_queries_take_null_and_repeated_rows(spark, workdir, library, ranks_library):
    texts = [None, "", "# same", "# same", "two  spaces ", "long " * 3000]
    write_documents(spark, workdir, [(9 - i, t, None, None, None) for i, t in enumerate(texts)])
    by_id = {9 - i: t or "" for i, t in enumerate(texts)}
    for row in token_counts.count_document_tokens(spark, workdir).collect():
        assert row.n_tokens == len(library.encode(by_id[row.doc_id], add_special_tokens=False).ids)
    for row in bpe_codec.encode_and_decode_documents(spark, workdir).collect():
        ids = ranks_library.encode_ordinary(by_id[row.doc_id])
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(by_id[row.doc_id].encode()).hexdigest()
    start = 0
    for row in sorted(token_files.store_document_tokens(spark, workdir).collect()):
        ids = library.encode(by_id[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_file_reads_single_documents_and_notices_damage(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream)
    documents = [np.arange(n, dtype="<u4").tobytes() for n in (1, 0, 40, 16, 17)]
    for i, ids in enumerate(documents):
        writer.add(i if i else None, ids)
    writer.finish()
    content = stream.getvalue()
    file = token_files.TokenFile(io.BytesIO(content), len(content))
    assert file.doc_ids == [None, 1, 2, 3, 4]
    assert [file.document(i) for i in (4, 2, 0, 1, 3)] == [documents[i] for i in (4, 2, 0, 1, 3)]
    damaged = bytearray(content)  # deliberately corrupted for the test
    damaged[8] ^= 255
    with pytest.raises(Exception):
        token_files.TokenFile(io.BytesIO(bytes(damaged)), len(content)).document(0)


def test_cached_pieces_give_the_same_ids(library):
    choose = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x1f", "\xa0", "　", "​", "\x85", "a", "é", "1", "'s", "'ll", "!", "<|endoftext|>", "<|end", "漢"]
    texts = ["", *["".join(choose.choices(parts, k=choose.randrange(14))) for _ in range(5000)]]
    encoder = token_files.WordCachingEncoder(tokenizer_content("byte_bpe_50k.json"), max_chars=5000)
    assert [encoder.encode(text) for text in texts] == [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
