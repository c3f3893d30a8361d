import hashlib
import os

import tiktoken
from tokenizers import Tokenizer

from mergelens.llm import byte_pairs, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", "Hello, world! It's 2024.", "naïve café — 東京 🎉\r\n\t x  y   ", "a" * 3000, "ab" * 5000 + " " * 700,
         "  \x85\x1c", "<|endoftext|>x<|endoftext|><|endoftext|>", None]


def frame(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(0, "", None), (None, "one two", "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS),
                                special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(frame(spark), RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_digests_and_empty_table(spark):
    row = byte_pairs.encoded_digests(frame(spark).where("doc_id = 7"), RANKS).first()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (7, 0, empty, empty)
    assert byte_pairs.encoded_digests(frame(spark).limit(0), RANKS).collect() == []


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    rows = token_counts.count_tokens(frame(spark), VOCABULARY, count_col="token_ids").collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.token_ids == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_document_lengths(spark):
    rows = {r.doc_id: r for r in token_counts.document_lengths(frame(spark).where("doc_id > 0"), VOCABULARY).collect()}
    assert (rows[7].n_bytes, rows[7].n_tokens, rows[7].over_limit) == (0, 0, False)
    assert rows[4].n_bytes == 10700 and rows[4].over_limit
