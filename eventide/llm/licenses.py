"""Licence notices in texts, found through a positional index of rare words.

Each notice has a key phrase that must be there word for word. Counting how
many documents hold each licence word gives the words of highest inverse
document frequency; a notice is looked up by the two rarest words of its key
phrase, whose positions must agree on where the phrase starts. The phrase is
then verified in full at the few places left.

Only Spark SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A usual wording, and the part of it that must be present."""

    label: str
    wording: str
    key: str
    base: bool = False


NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license", base=True),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2", base=True),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words in lower case. Separators around the text leave empty words at its ends."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS)


def _strings(words) -> Column:
    return F.array(*(F.lit(w) for w in words))


def document_counts(docs: DataFrame, notices=NOTICES) -> dict[str, int]:
    """In how many documents each word of the key phrases occurs."""
    licence_words = sorted({word for notice in notices for word in notice.key.split()})
    found = docs.select(F.explode(F.array_intersect(_words(F.col("text")), _strings(licence_words))).alias("word"))
    counts = {row.word: row["count"] for row in found.groupBy("word").count().collect()}  # one row per licence word
    return {word: counts.get(word, 0) for word in licence_words}


def _places(notice: Notice, counts: dict[str, int]) -> Column:
    """Where the key phrase of a notice starts, as positions in ``words``.

    Each of the two rarest words says where the phrase would start; the starts
    that both give are compared with the phrase. The work grows with the number
    of places, however many notices one text holds.
    """
    key = notice.key.split()
    rarest = sorted(range(len(key)), key=lambda k: (counts[key[k]], k))[:2]
    starts = F.array_intersect(*(F.transform(F.filter("spots", lambda spot: spot["word"] == key[k]),
                                             lambda spot: spot["at"] - k) for k in rarest))

    def stands_at(start: Column) -> Column:
        return reduce(and_, (F.get("words", start + k) == word for k, word in enumerate(key)))

    return F.filter(starts, lambda start: (start >= 0) & stands_at(start))


def _likeness(notice: Notice, places: Column) -> Column:
    """Largest share of the usual wording that stands in place around a key phrase."""
    wording = notice.wording.split()
    before = wording.index(notice.key.split()[0])

    def share(start: Column) -> Column:
        in_place = F.filter(F.sequence(F.lit(0), F.lit(len(wording) - 1)), lambda k: F.get("words", start - before + k)
                            == F.get(_strings(wording), k))
        return F.size(in_place) / len(wording)

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """Licence notices of every document, one row each.

    ``n_words``; for the base notices ``n_base`` (all places), ``first_word``
    and ``last_word`` (smallest and largest start, null without any) and
    ``base_labels``; ``labels`` of all notices; ``score``, the largest share of
    a notice's usual wording in place. Labels are distinct, sorted and joined
    with commas. A null text is an empty one: no words, no labels, score 0.
    """
    counts = document_counts(docs, notices)
    rare = sorted({word for notice in notices
                   for word in sorted(notice.key.split(), key=lambda w: counts[w])[:2]})
    lead = (F.element_at("words", 1) == "").cast("int")
    trail = ((F.element_at("words", -1) == "") & (F.size("words") > 1)).cast("int")
    spots = F.filter(F.transform("words", lambda word, at: F.when(word.isin(rare), F.struct(word.alias("word"), at.alias("at")))),
                     lambda spot: spot.isNotNull())
    # most documents hold none of the rare words and are done after this test
    spots = F.when(F.arrays_overlap("words", _strings(rare)), spots).otherwise(F.array().cast(
        "array<struct<word:string,at:int>>"))
    rows = (docs.select("doc_id", _words(F.col("text")).alias("words"))
            .select("doc_id", "words", lead.alias("lead"), (F.size("words") - lead - trail).alias("n_words"),
                    spots.alias("spots")))
    names = [f"places_{k}" for k in range(len(notices))]
    rows = rows.select("*", *(_places(notice, counts).alias(name) for notice, name in zip(notices, names)))
    rows = rows.select("*", F.concat(*(F.col(n) for n, notice in zip(names, notices) if notice.base)).alias("base"))

    def labels(only_base: bool) -> Column:
        found = [F.when(F.size(name) > 0, F.lit(notice.label)) for notice, name in zip(notices, names)
                 if notice.base or not only_base]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")

    return rows.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        (F.array_min("base") - F.col("lead")).cast("long").alias("first_word"),
        (F.array_max("base") - F.col("lead")).cast("long").alias("last_word"),
        labels(True).alias("base_labels"), labels(False).alias("labels"),
        F.greatest(*(_likeness(notice, F.col(name)) for notice, name in zip(notices, names))).alias("score"))
