"""Scores texts by cross-entropy difference between a target and a background language model.

Both are bigram models over one vocabulary. The background model counts every text, the target
model the texts that stand for what is wanted. A text's score is the mean over its words of the
target loss less the background loss: the lower, the more it reads like the target and unlike the
average.

The vocabulary has no list of words: a word is known by its hash, so rare words count like any
others. A model is a table of fixed size with the counts of words, of words as context, and of word
pairs, each found by hash. Few words share a place while there are fewer than places, and a pair
never counts for more than either of its words. So the size of a model doesn't depend on the number of
texts, and texts are scored where they are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.llm.text import mix, text_slices, with_id, words_of

WORD_BITS = 20  # 2**20 places for words
PAIR_BITS = 22  # 2**22 places for word pairs
ROWS = 1 << 16  # counts that leave a task in one batch


def _places(texts: pa.Array, word_bits: int, pair_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word, its places in a model: as a word, the word before it as context (the start of
    a text is one too), and the pair; and the bounds of each text."""
    words = words_of(texts)
    hashes = words.hashes()
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    starts = words.bounds[:-1]
    before[starts[starts < len(before)]] = 0
    pairs = mix(before * np.uint64(3) + hashes)
    word, context = (h >> np.uint64(64 - word_bits) for h in (hashes, before))
    places = np.stack([word, context + np.uint64(1 << word_bits), (pairs >> np.uint64(64 - pair_bits)) + np.uint64(2 << word_bits)])
    return places.astype(np.int64), words.bounds


def _model(texts: DataFrame, word_bits: int, pair_bits: int) -> np.ndarray:
    """The counts of every place in all ``texts``."""
    size = (2 << word_bits) + (1 << pair_bits)

    def count(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                places, n = np.unique(_places(part, word_bits, pair_bits)[0], return_counts=True)
                total[places] += n
        seen = np.flatnonzero(total)
        for i in range(0, len(seen), ROWS):
            some = seen[i : i + ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "uses"])

    sums = texts.select("text").mapInArrow(count, "place bigint, uses bigint").groupBy("place").agg(F.sum("uses").alias("uses")).toArrow()
    model = np.zeros(size, dtype=np.float32)
    model[sums["place"].to_numpy()] = sums["uses"].to_numpy()
    return model


def _losses(model: np.ndarray, places: np.ndarray, word_bits: int, weight: float, words: float) -> np.ndarray:
    """Bits to code each word after the one before it; rare contexts lean on single words."""
    word, context, pair = (model[p].astype(float) for p in places)
    single = (word + 1) / (words + (1 << word_bits))
    return -np.log2((np.minimum(pair, np.minimum(word, context)) + weight * single) / (context + weight))


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    word_bits: int = WORD_BITS,
    pair_bits: int = PAIR_BITS,
    smoothing: float = 10.0,
) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``target_loss`` and ``background_loss`` in bits
    per word, and ``score``, their difference.

    ``targets`` has, in a column of the id's name, the ids of texts the target model learns
    from. All texts train the background model. A null text or one without words has null losses and score.
    Without any target text that model knows nothing, and scores only tell how common a text's words
    are. Models have ``2**word_bits`` places for words and ``2**pair_bits`` for pairs.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = targets.select(F.col(id_column).alias("id")).hint("merge")  # one plan for any number of them
    models = [_model(rows, word_bits, pair_bits) for rows in (texts.join(wanted, "id", "left_semi"), texts)]
    sizes = [float(model[: 1 << word_bits].sum(dtype=float)) for model in models]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        for batch in batches:
            counts, sums = [], []
            for part in text_slices(batch.column(1)):
                places, bounds = _places(part, word_bits, pair_bits)
                filled = np.diff(bounds) > 0
                total = np.full((2, len(part)), np.nan)
                if filled.any():
                    for i, model in enumerate(shared.value):
                        total[i, filled] = np.add.reduceat(_losses(model, places, word_bits, smoothing, sizes[i]), bounds[:-1][filled])
                counts.append(np.diff(bounds))
                sums.append(total / np.maximum(counts[-1], 1))
            counts = np.concatenate([np.empty(0, np.int64), *counts])
            target, background = np.concatenate([np.empty((2, 0)), *sums], axis=1)
            columns = [pa.array(c, from_pandas=True) for c in (target, background, target - background)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), *columns], ["id", "n_words", "target_loss", "background_loss", "score"])

    columns = "n_words bigint, target_loss double, background_loss double, score double"
    rows = texts.select("id", "text").mapInArrow(score, with_id(texts, columns))
    return rows.withColumnRenamed("id", id_column)
