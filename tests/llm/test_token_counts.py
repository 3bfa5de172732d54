import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from signalyard.llm.token_counts import UnigramVocabulary, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_model(path, scores, byte_fallback):
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        pieces = [p for p in model.pieces if p.type != 6]
        del model.pieces[:]
        model.pieces.extend(pieces)
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, piece.score)
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


# Invented texts of many scripts, with runs of white space and unknown characters.
TEXTS = [None, "", " ", "   ", "Hello world", "  a  b\n\n\tc ", "naïve café über", "日本語のテキスト", "\U0001f600\U0001f601 x", "a" * 300, "the the of of " * 50]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_the_tokenizer(spark, path, byte_fallback):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("aeinrst éßñ漢\U0001f600 \n.,", k=rng.randint(1, 200))) for _ in range(200)]
    vocabulary = UnigramVocabulary.load(path, ranked=True)
    vocabulary.byte_fallback = byte_fallback
    model = unigram_model(path, vocabulary.scores, byte_fallback)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc.doc_id: r.n_tokens for r in count_tokens(df, vocabulary).collect()}
    assert [found[i] for i in range(len(texts))] == [len(model.encode(t or "")) for t in texts]
    assert count_tokens(df.limit(0), vocabulary).count() == 0


def test_ties_take_the_longer_last_piece():
    vocabulary = UnigramVocabulary({"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0, "abc": -3.0}, False)
    assert vocabulary.count("abc") == 1 and vocabulary.count("ab") == 1 and vocabulary.count("xxay") == 3
