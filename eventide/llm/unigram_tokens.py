"""Count the tokens that a unigram tokenizer makes of every text, without making them.

Texts fall apart into words at white space, since no piece of the vocabulary
holds a space mark but at its start.  For each distinct word, an Aho-Corasick
automaton enumerates the vocabulary pieces in it, and a Viterbi pass carries the
best score and its number of pieces to every position.  Sums are 64-bit floats
added from left to right, and a later path wins only with a higher score, as in
the ``tokenizers`` library's Unigram model, so ties and rounding agree with it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The mark that stands for a space before a word.
SPACE = "▁"
#: How far an unknown character scores below the worst piece.
_UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers.
_REMEMBERED = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a unigram model with their log probabilities."""

    pieces: dict[str, float]

    @classmethod
    def from_model_file(cls, path: str) -> Vocabulary:
        """The ordinary pieces of a sentencepiece model file.

        A unigram model brings its own scores.  Other models rank their pieces
        only; their scores follow Zipf's law on the rank.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in ids]
        if all(s <= 0 and s == int(s) for s in scores):
            scores = [-log(2.0 - s) for s in scores]
        return cls({model.id_to_piece(i): s for i, s in zip(ids, scores, strict=True)})


class Counter:
    """Counts pieces of words; built once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            if SPACE in piece[1:]:
                continue
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(vocabulary.pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word with its space mark: pieces, and the bytes of what no piece covers."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            found = self._known[word] = self._viterbi(word)
        return found

    def _viterbi(self, word: str) -> int:
        size = len(word)
        pieces: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, (length, score) in self._automaton.iter(word):
            pieces[end - length + 1].append((length, score))
        best: list[float | None] = [0.0, *[None] * size]
        count = [0] * (size + 1)
        for at in range(size):
            here, single = best[at], False
            for length, score in pieces[at]:
                total, end = score + here, at + length
                if best[end] is None or total > best[end]:
                    best[end], count[end] = total, count[at] + 1
                single |= length == 1
            if not single:
                total = self._unknown + here
                if best[at + 1] is None or total > best[at + 1]:
                    # Unknown characters become their bytes.
                    best[at + 1], count[at + 1] = total, count[at] + len(word[at].encode())
        return count[size]


def _count(load, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(load())
        for batch in batches:
            # Distinct words of the batch, each counted once.
            words = pc.split_pattern_regex(pc.fill_null(batch[name], ""), r"[ \t\n\v\f\r]+")
            flat = words.flatten().dictionary_encode()
            each = np.array([counter.word(SPACE + w) if w else 0 for w in flat.dictionary.to_pylist()], dtype=np.int64)
            sums = np.concatenate([[0], np.cumsum(each[flat.indices.to_numpy()] if len(flat) else each)])
            bounds = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(sums[bounds]))], names=["id", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``id`` and ``n_tokens``.

    Words are runs of characters other than ASCII white space; each is tokenized
    with a space mark before it.  Null and empty texts have 0 tokens, repeated
    rows are counted alike, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_count(lambda: Vocabulary(shared.value), "text"), f"id {kind}, n_tokens long")


def default_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

