"""Piece ids and decoded texts against the library."""

from __future__ import annotations

import os
import random

from cairn.llm import merge_encoding

# made-up strings that piece models treat in special ways
PARTS = ["'", " ", "  ", " " * 9, "\n", "a", "aa", "aaa", "the", "in", "ing", "er", "é", "1", "...", "<s>", "</s>", "<0x41>", "<unk>", "日本", "　",
         "😀", "́", "▁", "▁▁", "\x85", "\0", "abab"]


def test_ids_and_texts_equal_the_library(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick = random.Random(2)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(5000)] + [None, "", "x" * 50_000, "  " * 20_000, "ab" * 20_000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(None, "a b", "old")], "doc_id long, text string, ids string")
    rows = merge_encoding.encode_pieces(df).collect()
    assert len(rows) == len(texts) + 1 and all(r.library_agrees for r in rows)
    for r in rows:
        ids = library.encode("a b" if r.doc_id is None else texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == library.decode(ids)


def test_short_and_long_words_are_merged_alike():
    encoder = merge_encoding.MergeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick = random.Random(7)
    words = ["".join(pick.choices(" ethainsr", k=pick.randint(1, 20))) for _ in range(3000)]
    assert encoder.merge_words([w.encode() for w in words]) == [encoder.merge(w) for w in words]
