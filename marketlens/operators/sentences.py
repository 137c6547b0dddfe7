"""Sentences and words of review messages, with boundaries learned from the messages.

A full stop ends a sentence unless it belongs to an abbreviation, an initial or an
ordinal number. Which words are abbreviations isn't listed anywhere: they are short,
and nearly always followed by a full stop. The learning follows Kiss and Strunk,
"Unsupervised Multilingual Sentence Boundary Detection" (2006). All of it is counting
words and word pairs, so the model comes from ordinary aggregations, and what is
learned stays in tables that are joined to the words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import tokenize

#: Least scores of the paper: for abbreviations, pairs that belong together, and words that begin sentences.
ABBREVIATION = 0.3
PAIR = 7.88
STARTER = 30.0

_CHUNK = r"[^\p{Z}\t\n\x0B\f\r]+"
_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}.]+$"
_CLOSING = "[\"'”’»)\\]]*$"


class SentenceModel(NamedTuple):
    """Learned tables, all of lower-cased words without their full stop.

    ``words`` has for every abbreviation or frequent first word what it is, and
    whether it also stands inside sentences with a small or a capital letter.
    ``pairs`` has words with a full stop and what follows them too often for chance.
    """

    words: DataFrame
    pairs: DataFrame


def _chunks(text: str) -> Column:
    """(chunk, before, after) of every run without white space; null at the ends.

    The neighbours come from shifted copies of the array: inside a lambda, the
    text would be searched again for every chunk.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(_CHUNK), F.lit(0))
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), found), 1, F.size(found))
    after = F.slice(found, 2, F.size(found))
    return F.arrays_zip(found, before, after).cast("array<struct<chunk:string,before:string,after:string>>")


def _bare(chunk: Column) -> Column:
    """The chunk without signs around it; a full stop at its end stays."""
    return F.regexp_replace(chunk, _EDGES, "")


def _word(chunk: Column) -> Column:
    return F.lower(F.regexp_replace(_bare(chunk), r"\.+$", ""))


def _dotted(chunk: Column) -> Column:
    """Whether a word is followed by a single full stop."""
    return chunk.rlike(r"[\p{L}\p{N}]\." + _CLOSING)


def _capital(chunk: Column) -> Column:
    return _bare(chunk).rlike(r"^\p{Lu}")


def _ratio(together: Column, first: Column, second: Column, total: int) -> Column:
    """Dunning's log-likelihood ratio of two words that stand together more often than by chance."""

    def log(hits: Column, tries: Column, p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-12)), F.lit(1e-12))
        return hits * F.log(p) + (tries - hits) * F.log(1 - p)

    rest = F.lit(float(max(total, 1))) - first
    p, with_first, without = second / max(total, 1), together / first, (second - together) / F.greatest(rest, F.lit(1.0))
    apart = log(together, first, p) + log(second - together, rest, p)
    ratio = 2 * (log(together, first, with_first) + log(second - together, rest, without) - apart)
    return F.when(with_first > p, ratio).otherwise(0.0)


def learn_sentences(texts: DataFrame, text: str = "text") -> SentenceModel:
    """Learn abbreviations, first words and word pairs from all ``texts``.

    The texts are read once: different chunks are counted first, and their counts
    stay in Spark's cache, as all tables of the model come from them.
    """
    chunk, after = F.col("c.chunk"), F.col("c.after")
    first = F.coalesce(F.col("c.before").rlike(r"[.?!…]" + _CLOSING), F.lit(True))
    times = texts.select(F.explode(_chunks(text)).alias("c")).groupBy(
        chunk.alias("chunk"), F.when(chunk.contains("."), after).alias("after"), first.alias("first")
    ).agg(F.count("*").alias("times")).persist()
    seen = times.select(
        _word(F.col("chunk")).alias("word"), _dotted(F.col("chunk")).alias("dotted"), _word(F.col("after")).alias("after"),
        _capital(F.col("chunk")).alias("capital"), "first", "times",
    ).where("word != ''")
    counts = seen.groupBy("word").agg(
        F.sum("times").cast("double").alias("n"), F.sum(F.when(F.col("dotted"), F.col("times")).otherwise(0)).cast("double").alias("n_dotted"),
        (F.count_if(~F.col("capital")) > 0).alias("small"), (F.count_if(F.col("capital") & ~F.col("first")) > 0).alias("capital_inside"),
    )
    total, dots = counts.agg(F.sum("n"), F.sum("n_dotted")).first()
    total, dots = int(total or 0), float(dots or 0)

    # How much better "nearly always followed by a full stop" explains a word's full stops than chance does.
    by_chance, nearly = min(max(dots / max(total, 1), 1e-12), 1 - 1e-12), 0.99
    plain = F.col("n") - F.col("n_dotted")
    gain = 2 * (F.col("n_dotted") * F.log(F.lit(nearly / by_chance)) + plain * F.log(F.lit((1 - nearly) / (1 - by_chance))))
    letters = F.length(F.regexp_replace("word", r"\.", ""))
    score = gain * F.exp(-letters) * (F.length("word") - letters + 1) * F.pow(F.greatest(letters, F.lit(1)), -plain)
    counts = counts.withColumn("abbreviation", F.col("word").rlike(r"\p{L}") & (F.col("n_dotted") > 0) & (score >= ABBREVIATION))

    stops = seen.where("dotted AND after != ''").groupBy("word", "after").agg(F.sum("times").cast("double").alias("together"))
    known = counts.select("word", "n_dotted", "abbreviation")
    after = counts.select(F.col("word").alias("after"), F.col("n").alias("n_after"))
    pairs = stops.join(known, "word").join(after, "after")
    held = pairs.where((F.col("together") > 1) & (_ratio(F.col("together"), F.col("n_dotted"), F.col("n_after"), total) >= PAIR))
    ends = pairs.where("NOT abbreviation").groupBy("after").agg(F.sum("together").alias("begins")).withColumnRenamed("after", "word")
    starts = _ratio(F.coalesce("begins", F.lit(0.0)), F.lit(max(dots, 1.0)), F.col("n"), total) >= STARTER
    words = counts.join(ends, "word", "left").withColumn("starter", starts)
    return SentenceModel(words.select("word", "abbreviation", "starter", "small", "capital_inside"), held.select("word", "after"))


def sentence_tokens(texts: DataFrame, model: SentenceModel, keep: list[str], text: str = "text") -> DataFrame:
    """Word and punctuation tokens of every text: ``keep``, sentence, pos and word.

    ``sentence`` and ``pos`` count from 0 within the text. A full stop is a token of
    its own at the end of a sentence and stays with its word elsewhere, as in
    "Sr. Silva". Question and exclamation marks always end a sentence, and dots
    in a row do before a word that is only capital when it begins one. Rows that
    repeat give their tokens once each; null and empty texts have none.
    """
    rows = texts.where(F.col(text).isNotNull()).select(*keep, F.col(text).alias("text"), F.sha2(text, 256).alias("digest"))
    chunks = rows.select("digest", "text").distinct().select("digest", F.posexplode(_chunks("text")).alias("place", "c"))
    marks = chunks.select("digest", "place", "c.chunk", F.col("c.after").alias("follows")).where(
        F.col("follows").isNull() | F.col("chunk").rlike("[.?!…]" + _CLOSING)
    )
    found = marks.join(_boundaries(marks, model), ["chunk", "follows"], "left").groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct(
            "place", F.coalesce("ends", F.lit(True)).alias("ends"), F.coalesce("stays", F.lit(False)).alias("stays")
        ))).alias("marks")
    )
    tokens = rows.join(found, "digest").select(*keep, F.posexplode(_placed_tokens("text", "marks")).alias("pos", "token"))
    return tokens.select(*keep, "token.sentence", "pos", "token.word")


def _boundaries(marks: DataFrame, model: SentenceModel) -> DataFrame:
    """For every different chunk and what follows it: does a sentence end there, and does a full stop stay with its word?"""
    chunk, follows = F.col("chunk"), F.col("follows")
    pairs = marks.where(follows.isNotNull()).select("chunk", "follows").distinct().select(
        "chunk", "follows", _word(chunk).alias("word"), _word(follows).alias("after"), _dotted(chunk).alias("dotted"), _capital(follows).alias("capital")
    )
    own = model.words.where("abbreviation").select("word", "abbreviation")
    begin = model.words.where("starter OR (small AND NOT capital_inside)").select(F.col("word").alias("after"), F.lit(True).alias("opens"))
    pairs = pairs.join(own, "word", "left").join(begin, "after", "left").join(model.pairs.withColumn("held", F.lit(True)), ["word", "after"], "left")

    opens = F.col("capital") & F.coalesce("opens", F.lit(False))
    short = F.coalesce("abbreviation", F.lit(False)) | F.col("word").rlike(r"^\p{L}$")
    number = F.col("word").rlike(r"^\p{N}+$") & ~F.col("capital")
    bound = F.coalesce("held", F.lit(False)) & (short | F.col("word").rlike(r"^\p{N}+$"))
    ends = (
        F.when(chunk.rlike("[?!]" + _CLOSING), True)
        .when(F.col("dotted"), F.when(bound | number, False).when(short, opens).otherwise(True))
        .when(chunk.rlike(r"(\.{2,}|…)" + _CLOSING), opens)
        .otherwise(False)
    )
    return pairs.select("chunk", "follows", ends.alias("ends"), (F.col("dotted") & chunk.endswith(".") & ~ends).alias("stays"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, even where ``use`` has lambdas that read it for every item."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed_tokens(text: str, marks: str) -> Column:
    """(sentence, word) of every token, from the marked places: where a sentence ends or a full stop stays.

    The text is cut after every marked chunk, and the parts of a sentence are put together again.
    """
    def stay(tokens: Column) -> Column:
        return F.concat(F.slice(tokens, 1, F.size(tokens) - 2), F.array(F.concat(F.element_at(tokens, -2), F.lit("."))))

    def parts(chunks: Column) -> Column:
        def part(mark: Column, k: Column) -> Column:
            before = F.coalesce(F.get(F.col(marks), k - 1)["place"], F.lit(-1))
            words = tokenize(F.array_join(F.slice(chunks, before + 2, mark["place"] - before), " "), lowercase=False)
            return _once(words, lambda tokens: F.when(mark["stays"], stay(tokens)).otherwise(tokens))

        return F.transform(F.col(marks), part)

    def sentences(cut: Column, ends: Column) -> Column:
        def sentence(end: Column, k: Column) -> Column:
            before = F.coalesce(F.get(ends, k - 1), F.lit(-1))
            words = F.flatten(F.slice(cut, before + 2, end - before))
            return F.transform(words, lambda word: F.struct(k.alias("sentence"), word.alias("word")))

        return F.flatten(F.transform(ends, sentence))

    chunks = F.regexp_extract_all(F.col(text), F.lit(_CHUNK), F.lit(0))
    ends = F.filter(F.transform(F.col(marks), lambda mark, k: F.when(mark["ends"], k)), lambda k: k.isNotNull())
    return _once(_once(chunks, parts), lambda cut: _once(ends, lambda places: sentences(cut, places)))


def punkt_review_tokens(reviews: DataFrame) -> DataFrame:
    """Sentence-aware tokens of all review messages, learned from the same messages.

    Columns: review_id, sentence, pos and word. This stands in for a tokenizer
    whose model was trained on other texts, so single boundaries can differ.
    """
    texts = reviews.select("review_id", F.col("review_comment_message").alias("text"))
    return sentence_tokens(texts, learn_sentences(texts), ["review_id"])
