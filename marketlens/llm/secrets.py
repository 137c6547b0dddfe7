"""Secrets in texts, by regular expressions behind an index of trigrams.

A text can only match a rule if it has certain trigrams. They are derived from each
rule's expression, and an index lists the texts that have each of them. Where a
rule's lists meet are its candidates, and only those are searched with the
expression. Rules that need no trigram, such as runs of hexadecimal digits, search
every text. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of its ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds in the order in which spans of one start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Matches of a text that are placed together.
PLACED = 200

#: Spellings of a part of an expression that are listed one by one, at most.
_SPELLINGS = 64


def _spellings(tree) -> list[set[str] | None]:
    """The parts of an expression in order: all spellings of each, or None where there are too many."""
    parts: list[set[str] | None] = []
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            parts.append({chr(value)})
        elif name == "SUBPATTERN":
            parts.append(_whole(value[-1]))
        elif name == "BRANCH":
            ways = [_whole(x) for x in value[1]]
            parts.append(None if None in ways else set().union(*ways))
        elif name == "MAX_REPEAT" and value[1] == 1 and (once := _whole(value[2])):
            parts.append(once | {""} if value[0] == 0 else once)
        else:
            parts.append(None)
    return parts


def _joined(parts: list[set[str]]) -> set[str] | None:
    size = reduce(lambda n, p: n * len(p), parts, 1)
    return {"".join(x) for x in product(*parts)} if size <= _SPELLINGS else None


def _whole(tree) -> set[str] | None:
    parts = _spellings(tree)
    return None if None in parts else _joined(parts)


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Trigrams of which a match has, in lower case, all of one of the lists.

    They come from the stretch of the expression with few spellings whose
    shortest one is longest. None if no stretch has three letters for certain.
    """
    stretches: list[list[set[str]]] = [[]]
    for part in _spellings(re._parser.parse(pattern)):
        if part is None:
            stretches.append([])
        elif _joined([*stretches[-1], part]) is None:
            stretches.append([part])
        else:
            stretches[-1].append(part)
    spelled = max((_joined(s) for s in stretches), key=lambda words: min(map(len, words)))
    if min(map(len, spelled)) < 3:
        return None
    words = {w.lower() for w in spelled}
    return sorted(sorted({w[k : k + 3] for k in range(len(w) - 2)}) for w in words)


def _any_of(trigrams: list[str]) -> str:
    """An expression that finds every place of the trigrams in one pass, in letters of either case."""

    def either(letter: str) -> str:
        return f"[{letter}{letter.upper()}]" if letter.isalpha() else re.escape(letter)

    ways = [either(a) + "(?:" + "|".join(either(t[1]) + either(t[2]) for t in rest) + ")" for a, rest in groupby(trigrams, lambda t: t[0])]
    return f"(?=({'|'.join(ways)}))"


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Which rules each text may match: doc_id and ``kinds``, for texts with any.

    The index has a row for each text and trigram of the rules; a rule's
    candidates are the texts that are listed under all trigrams of one spelling.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for way in q for t in way})
    present = F.array_distinct(F.regexp_extract_all("text", F.lit(_any_of(trigrams)), F.lit(1)))
    index = documents.select("doc_id", F.explode(present).alias("trigram")).withColumn("trigram", F.lower("trigram"))
    met = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))

    def has(way: list[str]) -> Column:
        return reduce(Column.__and__, (F.array_contains("found", t) for t in way))

    kinds = F.array_compact(F.array(*(F.when(reduce(Column.__or__, map(has, q)), F.lit(k)) for k, q in queries.items())))
    return met.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


_SPANS = "array<struct<start:int,end:int,text:string>>"


def _placed(pairs: Column) -> Column:
    """The matches' places, counted from the end of the match before the first; and where the last one ends."""

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["between"]
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("text"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add)


def _moved(groups: Column) -> Column:
    """The groups' matches, each group counted on from the end of the one before."""

    def add(done: Column, group: Column) -> Column:
        spans = F.transform(group["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["text"].alias("text")))
        return F.struct((done["at"] + group["at"]).alias("at"), F.concat(done["all"], F.array(spans)).alias("all"))

    return F.aggregate(groups, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("all")), add, lambda done: done["all"])


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """(start, order, end, kind) of the rule's matches, in characters.

    What stands between matches and the matches themselves give the places.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(F.transform(between, F.length).alias("between"), found.alias("found"))
    pairs = F.slice(pairs, 1, F.size(found))
    # Places are counted within groups of matches and then over the groups, since a
    # fold copies all that it has found for every match that it adds.
    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / PLACED)), lambda k: _placed(F.slice(pairs, k * PLACED + 1, PLACED)))
    spans = F.flatten(_moved(groups))
    long = F.filter(spans, lambda s: F.length(F.regexp_extract(s["text"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(long, lambda s: F.struct(s["start"], F.lit(order).alias("order"), s["end"], F.lit(rule.kind).alias("kind")))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` (start, order, end, kind) of the secrets of every text.

    Matches of a rule are the leftmost ones that don't overlap, with starts and
    ends in characters. Null and empty texts have none. Rows that share a
    doc_id, and rows without one, are searched each by itself.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    listed = candidates(texts, rules).withColumnRenamed("doc_id", "listed_id")
    rows = texts.join(listed, texts["doc_id"].eqNullSafe(listed["listed_id"]), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    parts = []
    for order, rule in enumerate(rules):
        may = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        parts.append(F.when(may & F.col("text").rlike(rule.pattern), _spans(rule, order, F.col("text"))).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*parts)).alias("spans"))


def listed_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
