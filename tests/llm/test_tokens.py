"""Tokens against the tokenizers library, and files against the ids that went into them."""

import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from snapwarden.llm import bpe, token_files


def test_ids_and_decoded_text_equal_the_library(odd_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    encoded = bpe.encode_texts(odd_docs, tokenizer_file)
    assert encoded.columns == ["doc_id", "part", "row", "token_ids"]
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in encoded.collect():
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.token_ids == want
    for row in bpe.decode_ids(encoded, tokenizer_file).collect():
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_cuts_never_split_a_token(tokenizer_file):
    encoder = bpe.FragmentEncoder(tokenizer_file)
    assert not encoder.inside.all() and encoder.inside.any()


def test_table_forgets_chunks_beyond_its_limit(tokenizer_file):
    table = bpe.ChunkTable(bpe.FragmentEncoder(tokenizer_file).encode_chunks, limit=3)
    first = table.encode(pa.array(["a b c", "d"]))[0].tolist()
    assert table.encode(pa.array(["e f"]))[0].tolist() != first
    assert table.encode(pa.array(["a b c", "d"]))[0].tolist() == first


def test_files_give_back_ids_in_order(spark, odd_docs, no_docs, tokenizer_file, scratch_dir):
    library = Tokenizer.from_file(tokenizer_file)
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(odd_docs, path, tokenizer_file, end_id=1)
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in
            token_files.with_checksums(token_files.read_tokens(spark, path)).collect()}
    start = 0
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in odd_docs.collect()):
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert (rows[doc_id].start, rows[doc_id].token_ids) == (start, ids)
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_lengths(spark, path).columns == ["doc_id", "start", "n_tokens"]
    token_files.write_token_files(no_docs, f"{path}-none", tokenizer_file, end_id=1)
    assert token_files.read_tokens(spark, f"{path}-none").count() == 0
