"""Finding licence notices in documents by an exact set-similarity join.

A text block matches a notice if it holds at least CONTAINMENT of the notice's distinct words. It names
the notice's licence if it also holds the phrases that tell that licence from others. A block is a line with the words that follow it in its
paragraph, as many as the longest notice has, so a notice may be wrapped anywhere.

Words are ordered by how many documents hold them, rarest first. A block that reaches the threshold must hold one of a notice's rarest words (prefix filter), must have enough words at all
(length filter), and from the first word in common on, both sides must have enough words left
(positional filter). Only what passes all three is compared word by word.

Phrases that name a licence outright are looked up as well. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from retentia.session import materialize

CONTAINMENT = 0.8

# Phrases and the label each stands for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Customary notices, the label each stands for, and the phrases that tell the licence from others. These
# are phrases where a single word would also be a common one elsewhere, such as the German "mit".
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license; 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-sa", "Licensed under CC BY-NC-SA 4.0", "cc by nc sa"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3", "gnu general public license; 3"),
    ("gpl-3", "Licensed under the General Public License, version 3", "the general public license; 3"),
    ("lgpl", "Licensed under the GNU Lesser General Public License", "lesser general public license"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license; 2"),
    ("reserved", "Copyright. All rights reserved", "reserved"),
]

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text (digits, letters and all characters beyond ASCII, A-Z made small), each
    between single spaces. A text without words is one space."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(text.cast("string"), F.lit("")), _CAPITALS, _SMALL), F.lit(" ")),
                            _BETWEEN, " ")


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(words: Column) -> Column:
    """Per phrase: label, number of places, word numbers of the first and the last place."""
    found = []
    for phrase, label in PHRASES.items():
        within, back = f" {phrase} ", f" {phrase} "[::-1]
        n = F.when(F.contains(words, F.lit(within)), F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0)
        first = _spaces(F.substring_index(words, within, 1))
        last = _spaces(words) - _spaces(F.substring_index(F.reverse(words), back, 1)) - len(phrase.split()) - 1
        found.append(F.when(n > 0, F.struct(F.lit(label).alias("label"), n.cast("bigint").alias("n"),
                                            first.cast("bigint").alias("first"), last.cast("bigint").alias("last"))))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def _need(size: Column) -> Column:
    return F.ceil(size * F.lit(CONTAINMENT) - 1e-9).cast("int")


def notice_blocks(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """(id, copy, line, label, containment, named) for every line at which a block starts that matches a notice.

    ``docs`` has id, copy and text; ``notices`` has label, notice and key (phrases that
    name the licence, with semicolons between them) and is small: it is broadcast, as are the distinct words of it. A block is
    compared as a set of words. ``named`` tells whether the key phrases are there.
    """
    listed = notices.select("label", "notice", F.transform(F.split("key", ";"), spaced_words).alias("key"),
                            F.split(F.trim(spaced_words(F.col("notice"))), " ").alias("words"))
    longest = listed.agg(F.max(F.size("words"))).first()[0] or 1
    listed = listed.withColumn("words", F.array_distinct("words"))
    vocabulary = [r["word"] for r in listed.select(F.explode("words").alias("word")).distinct().collect()]
    known = F.array(*[F.lit(w) for w in sorted(vocabulary)])
    # a look at the whole text first: most texts hold too few words of any notice. The array binds the
    # words in common, so that they are found once per text and not once per notice.
    sets = [r["words"] for r in listed.select("words").distinct().collect()]
    within = F.array_intersect(known, F.split(spaced_words(F.col("text")), " "))
    some = materialize(docs.where(F.exists(F.array(within), lambda held: reduce(
        or_, [F.size(F.array_intersect(held, F.array(*[F.lit(w) for w in words]))) >= _need(F.lit(len(words))) for words in sets], F.lit(False)))))
    counted = some.select(F.explode(within).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    frequency = {r["word"]: r["n"] for r in counted}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    ordered = F.array(*[F.lit(w) for w in order])

    rules = listed.select("label", "notice", "key", F.array_intersect(ordered, "words").alias("words")).withColumn("need", _need(F.size("words")))
    prefix = rules.select("*", F.posexplode(F.slice("words", F.lit(1), F.size("words") - F.col("need") + 1)).alias("at", "word"))
    # the words of each line with a space after each; a line without words ends a paragraph
    lines = some.select("id", "copy", F.transform(F.split("text", "\n"), lambda x: F.ltrim(spaced_words(x))).alias("lines"))
    lines = lines.select("id", "copy", F.transform("lines", lambda x: F.when(x == "", "\n").otherwise(x)).alias("lines"))
    lines = lines.select("id", "copy", "lines", F.posexplode("lines").alias("line", "block")).where(F.col("block") != "\n")
    after = F.substring_index(F.array_join(F.slice("lines", F.col("line") + 2, F.lit(longest)), ""), "\n", 1)
    blocks = lines.select("id", "copy", "line", F.concat(F.lit(" "), "block", F.substring_index(after, " ", longest), F.lit(" ")).alias("block"))
    blocks = blocks.withColumn("has", F.array_intersect(ordered, F.split("block", " ")))
    near = (blocks.select("*", F.posexplode("has").alias("place", "word"))
            .join(F.broadcast(prefix), "word")
            .where((F.size("has") >= F.col("need"))                                                     # length
                   & (F.least(F.size("words") - F.col("at"), F.size("has") - F.col("place")) >= F.col("need"))))   # position
    common = F.size(F.array_intersect("has", "words"))
    return (near.where(common >= F.col("need"))
            .select("id", "copy", "line", "label", (common / F.size("words")).alias("containment"),
                    F.forall("key", lambda x: F.contains("block", x)).alias("named")).distinct())


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels per row of ``docs``.

    Returns id_col, n_words, n_base (places of the phrases), first_word and last_word (the word
    numbers, from 0, at which the first and the last of them start; else null), base_labels, labels
    (phrases and named notices; distinct, sorted, joined by commas), score: 1 for a phrase, else the
    best containment of a named notice, else 0, and near_labels: those of all notices that a block
    matches, named or not, such as "mit" for "Released under the Zlib License". Null and empty texts
    have no words and no labels. Equal rows get equal results.
    """
    spark = docs.sparkSession
    notices = notices if notices is not None else spark.createDataFrame(NOTICES, "label string, notice string, key string")
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    based = rows.select("id", "copy", spaced_words(F.col("text")).alias("words")).select(
        "id", "copy", (_spaces(F.col("words")) - 1).cast("bigint").alias("n_words"), _phrase_places(F.col("words")).alias("found"))
    matched = (materialize(notice_blocks(rows, notices)).groupBy(F.col("id").alias("of"), F.col("copy").alias("of_copy"))
               .agg(F.collect_set(F.when(F.col("named"), F.col("label"))).alias("more"), F.max(F.when(F.col("named"), F.col("containment"))).alias("best"),
                    F.collect_set("label").alias("near")))
    both = based.join(matched, F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")), "left")
    base_labels = F.array_distinct(F.transform("found", lambda x: x["label"]))
    return both.select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate("found", F.lit(0).cast("bigint"), lambda total, x: total + x["n"]).alias("n_base"),
        F.array_min(F.transform("found", lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform("found", lambda x: x["last"])).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        F.array_join(F.array_sort(F.coalesce("near", F.array().cast("array<string>"))), ",").alias("near_labels"))
