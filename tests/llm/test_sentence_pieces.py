"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

from sentencepiece import SentencePieceProcessor

from citystreams.llm import sentence_pieces

DOCS = "doc_id long, text string, ids string"


def odd_texts():
    draw = random.Random(2)
    letters = "aab  b▁\n\tetionзд中文ข梦😀𠀀\x00é́<0x41></s>"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(50))) for _ in range(1500)]
    return texts + [" " * n for n in range(40)] + [" " * n + "a" for n in range(40)] + [
        None, "", "x" * 20_000, " " * 20_000 + "y", "tion" * 4000, "A whole sentence, with words. " * 2000]


def test_ids_and_texts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, texts = SentencePieceProcessor(model_file=path), odd_texts()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts + texts[:3])], DOCS)
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, path), path).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        own = library.encode((texts + texts[:3])[row.doc_id] or "", add_eos=True)
        assert row.ids == own and row.text == library.decode(own)
    assert sentence_pieces.encode_texts(docs.where("false"), path).count() == 0


def test_any_list_of_ids_is_decoded_like_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, draw = SentencePieceProcessor(model_file=path), random.Random(3)
    lists = [[draw.randrange(1, 600) for _ in range(draw.randrange(12))] for _ in range(1000)]
    frame = spark.createDataFrame(list(enumerate(lists)) + [(-1, None)], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in sentence_pieces.decode_ids(frame, path).collect()}
    assert found.pop(-1) is None
    assert [found[i] for i in range(len(lists))] == [library.decode(ids) for ids in lists]
