"""The general English stop list used when a caller gives none.

Spark ships an English stop list with ``StopWordsRemover``; it is extended by
the fragments that punctuation removal leaves from contractions.
"""

from __future__ import annotations

from reviewlens.config import CONTRACTION_FRAGMENTS


def default_stopwords() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover

    words = [w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")]
    return sorted(set(words) | set(CONTRACTION_FRAGMENTS))
