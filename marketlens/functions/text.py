"""Text expressions: city folding, review tokenization and stop words."""

import os
import zipfile

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word and punctuation tokens: runs of letters, marks and digits that may be
# joined by one of - ' . , ; a run of two or more dots; or any single
# character that is not a letter, mark, digit, separator or control blank.
TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}]+(?:[-'.,][\p{L}\p{M}\p{N}]+)*"
    r"|\.{2,}"
    r"|[^\p{L}\p{M}\p{N}\p{Z}\t\n\x0B\f\r]"
)

# Tokens removed from the word counts besides the Portuguese stop words:
# punctuation, single letters and small numbers that carry no meaning in a
# review.  0 and 9 are deliberately absent.
EXTRA_REMOVED_TOKENS = (
    ".", "..", "...", "....", ".....", "’", '"', ":", ",", "(", ")", "!", "-", "_",
    "$", "%", "*", "^", "¨", "<", ">", "?", ";", "/", "+", "=",
    "e", "o", "a", "é", "q",
    "1", "2", "3", "4", "5", "6", "7", "8", "10", "20", "100",
)

STOP_WORDS_LANGUAGE = "portuguese"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stop_words(language: str = STOP_WORDS_LANGUAGE) -> list[str]:
    """Spark ML's default stop list for ``language``.

    Asked from the JVM when a classic Spark session is active; otherwise
    (for example over Spark Connect) read from the same Spark ML jar.
    """
    try:
        from pyspark.ml.feature import StopWordsRemover

        return list(StopWordsRemover.loadDefaultStopWords(language))
    except Exception:
        words = stop_words_offline(language)
        if not words:
            raise
        return words


def stop_words_offline(language: str = STOP_WORDS_LANGUAGE) -> list[str]:
    """The same list as :func:`stop_words`, read from the Spark ML jar.

    For code that has no Spark session, such as SQL written for another
    engine.  Returns an empty list when the jar cannot be found.
    """
    import pyspark

    jars = os.path.join(os.path.dirname(pyspark.__file__), "jars")
    if not os.path.isdir(jars):
        return []
    for name in sorted(os.listdir(jars)):
        if name.startswith("spark-mllib_") and name.endswith(".jar"):
            with zipfile.ZipFile(os.path.join(jars, name)) as jar:
                member = f"org/apache/spark/ml/feature/stopwords/{language}.txt"
                return jar.read(member).decode("utf-8").split()
    return []


def removed_words(language: str = STOP_WORDS_LANGUAGE) -> list[str]:
    """Every token the clean word counts drop: stop words plus the extras."""
    return sorted(set(stop_words(language)) | set(EXTRA_REMOVED_TOKENS))


def tokenize(text: Column | str, lowercase: bool) -> Column:
    """Array of the tokens of ``text``, left to right; NULL text gives NULL."""
    text = _col(text)
    if lowercase:
        text = F.lower(text)
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _fold_udf():
    # Built inside a factory so the function ships by value to executors.
    import pandas as pd

    @F.pandas_udf("string")
    def fold(s: pd.Series) -> pd.Series:
        import unicodedata

        import numpy as np

        codes, uniques = pd.factorize(s, use_na_sentinel=True)
        # One folding per distinct value; the trailing None is what the
        # NULL code -1 picks.
        folded = np.array(
            [unicodedata.normalize("NFKD", u).encode("ascii", "ignore").decode("ascii")
             for u in uniques] + [None],
            dtype=object,
        )
        return pd.Series(folded[codes], index=s.index, dtype=object)

    return fold


def ascii_fold(city: Column | str) -> Column:
    """Unicode NFKD decomposition, then every non-ASCII character deleted.

    Case, blanks and NULL are kept: ``são paulo`` gives ``sao paulo``,
    ``4º`` gives ``4o`` and a name of only non-Latin letters gives ``''``.
    Spark has no normalization function, so this is an Arrow-batched pandas
    UDF that folds each distinct value of a batch once.
    """
    return _fold_udf()(_col(city))


def marker_label(city: Column | str) -> Column:
    """Popup text of a map marker: ``City : `` and the city; NULL city stays NULL."""
    return F.concat(F.lit("City : "), _col(city))
