"""Token counts against the tokenizers library's own unigram model."""

import os
import random

import pytest

from eventide.llm.unigram_tokens import SPACE, Vocabulary, count_tokens, default_model


def library_counts(vocabulary, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    bytes_ = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    model = models.Unigram([("<unk>", 0.0), *vocabulary.pieces.items(), *bytes_], 0, True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split("\x00", "removed"), pre_tokenizers.Metaspace(SPACE, "always", True)])
    return [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def check(spark, vocabulary, texts):
    # White space is one space here, which the library's space mark stands for.
    plain = [" ".join((t or "").split(" ")) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, count_tokens(docs.repartition(3), vocabulary).collect()))
    assert found == dict(enumerate(library_counts(vocabulary, plain)))


def test_small_vocabulary_with_ties(spark):
    rng = random.Random(4)
    pieces = {SPACE: -2.0, SPACE + "a": -3.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, "abab": -4.0, "c": -2.5, "bc": -3.5}
    texts = [" ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 8))) for _ in range(200)]
    check(spark, Vocabulary(pieces), texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_public_vocabulary(spark):
    rng = random.Random(5)
    words = "The quick brown foxes' naïve café 北京 tokenization... 123,456 unbelievably don't 🙂 x".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)] + ["a" * 3000]
    check(spark, Vocabulary.from_model_file(default_model()), texts)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n "), (None, "a\n a"), (None, "a\n a")], "doc_id long, text string")
    found = count_tokens(docs, Vocabulary({SPACE: -1.0, "a": -1.0})).collect()
    assert sorted((r.id or 0, r.n_tokens) for r in found) == [(0, 4), (0, 4), (1, 0), (2, 0), (3, 0)]
    assert count_tokens(docs.limit(0), Vocabulary({"a": -1.0})).collect() == []
