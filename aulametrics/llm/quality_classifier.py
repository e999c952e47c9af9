"""Text quality from a naive Bayes support vector machine over n-grams.

Tokens are runs of letters and digits, and runs of signs. A text's indicators
are its tokens and pairs of neighbouring tokens. A token that repeats the one
before it counts as ``repeated``, so that stuttering text looks alike whatever
its words are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.llm import linear
from aulametrics.llm.words import SPACE, hash_ranges, mix, text_bytes, word_weights

SAMPLE_ROWS = 5_000
REPEATED = np.uint64(0x5EED5EED5EED5EED)
PAIR = np.uint64(0x9E3779B97F4A7C15)

_SIGN = np.zeros(256, dtype=bool)
_SIGN[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every token and token pair, once per text."""
    data, bounds = text_bytes(texts)
    kind = np.where(SPACE[data], 0, np.where(_SIGN[data], 2, 1)).astype(np.int8)
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[first] = kind[first] > 0
    starts = np.flatnonzero(begins)
    tokens = hash_ranges(data, starts, word_weights(lower=True))
    rows = np.searchsorted(bounds, starts, side="right") - 1
    together = rows[1:] == rows[:-1]
    again = np.flatnonzero(together & (tokens[1:] == tokens[:-1])) + 1
    tokens[again] = REPEATED
    pairs = mix(tokens[:-1] * PAIR + tokens[1:])[together]
    return linear.once(np.concatenate([rows, rows[1:][together]]), np.concatenate([tokens, pairs]))


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(``doc_id``, ``score``): the probability that ``quality`` is 1, for every document.

    Fits on at most ``sample_rows`` labelled documents whose ``doc_id`` passes
    ``may_learn``. A null text is empty; an empty text gets the score of a text
    without any known n-gram. Without both labels in the sample, all scores
    are those of the label that there is.
    """
    may_learn = F.lit(True) if may_learn is None else may_learn
    model = linear.fit(linear.labelled_sample(docs, labels, "quality", may_learn, sample_rows), ngrams)
    return linear.score(docs, model, ngrams)
