"""Licence phrases and notices in texts.

Short phrases are found exactly. Longer notices are often reflowed, shortened or reworded,
so they are first proposed by voting: every four consecutive words of every text are hashed and
joined to the positions of the same words in the notices below. Matches of one copy of a notice
lie on one diagonal (text position minus notice position), and diagonals that lie within a few
words of each other, as insertions and deletions leave them, are merged. Then the words at that
place are compared with the notice. It counts as found if enough of its words are there in the
same order, and no other notice fits the same place better.

All of it is built-in DataFrame functions. Texts are compared in lower case. A null text is
an empty one. Documents are told apart by id and text, so repeated rows get the same result,
each in its own row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.llm.tables import DOCUMENTS, read_table, texts

# What separates words: all of ASCII but digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# The opening sentences by which these licences are usually declared.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the Software), to deal in the Software "
           "without restriction",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use "
                  "this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                  "the terms of the GNU General Public License as published by the Free Software "
                  "Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
           "or without fee is hereby granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International "
                 "License",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                    "International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
GRAM = 4
LARGEST_SHIFT = 3
LEAST_COVER = 0.75


def _notice_words(notice: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, NOTICES[notice].lower()) if w]


# Words before a match that can belong to the same notice.
_REACH = max(len(_notice_words(n)) for n in NOTICES) + LARGEST_SHIFT


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def _grams(words: Column) -> Column:
    """A hash of every ``GRAM`` consecutive words, by position from 0."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, GRAM)))


def _phrase_places(words: Column) -> Column:
    """Start and label of every phrase in ``words``."""
    places = "array<struct<start: int, label: string>>"

    def at(phrase: str, label: str) -> Column:
        parts = phrase.split()
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), lambda i: F.slice(
            words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
        found = F.transform(starts, lambda i: F.struct(i, F.lit(label))).cast(places)
        rarest = max(parts, key=len)
        return F.when((F.size(words) >= len(parts)) & F.array_contains(words, rarest), found
                      ).otherwise(F.array().cast(places))

    return F.concat(*(at(phrase, label) for phrase, label in PHRASES.items()))


def _notice_grams(spark: SparkSession) -> DataFrame:
    notices = spark.createDataFrame(list(NOTICES.items()), "notice string, text string")
    return notices.select("notice", F.posexplode(_grams(_words(F.col("text")))).alias(
        "notice_at", "notice_gram"))


def _notice_places(spark: SparkSession) -> DataFrame:
    """Each notice's size and the places of its words, as bits of a number for each word."""
    rows = []
    for notice in NOTICES:
        words = _notice_words(notice)
        rows.append((notice, len(words), {
            w: sum(1 << i for i, other in enumerate(words) if other == w) for w in words}))
    return spark.createDataFrame(
        rows, "notice string, notice_size int, word_places map<string, bigint>")


def _words_in_order(words: Column) -> Column:
    """How many of the notice's words are in ``words`` in the same order: the longest common
    sequence, whose table has one row of bits for each word. Notices have up to 62 words."""
    every = F.expr("shiftleft(1L, notice_size) - 1L")

    def step(free: Column, word: Column) -> Column:
        at = free.bitwiseAND(F.coalesce(F.try_element_at("word_places", word), F.lit(0).cast("long")))
        return (free + at).bitwiseOR(free - at).bitwiseAND(every)

    return F.col("notice_size") - F.bit_count(F.aggregate(words, every, step))


def _best_at_place(notices: Column) -> Column:
    """The notices without those that overlap one with more matching words or a larger share."""
    def beaten(n: Column) -> Column:
        return F.exists(notices, lambda o: (o["label"] != n["label"]) & (o["first"] <= n["last"]) & (
            n["first"] <= o["last"]) & (F.struct(o["matching"], o["cover"]) > F.struct(
                n["matching"], n["cover"])))
    return F.filter(notices, lambda n: ~beaten(n))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: ``n_words``, ``places`` (start and label of each phrase) and
    ``notices`` (label, share of its words found, first and last word, and number of matching
    words of each notice found)."""
    words = texts(docs, id_col, text_col).toDF("doc_id", "text").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    # Before its grams, each document has one row of its own, whose notice is "".
    row = ("array<struct<gram: bigint, n_words: int, places: array<struct<start: int, label: string>>, "
           "around: array<string>>>")
    notice_grams = _notice_grams(docs.sparkSession)
    known_grams = [r["notice_gram"] for r in notice_grams.collect()]  # as many as the notices have
    of_words = F.col("words")
    document = F.array(F.struct(F.lit(None), F.size(of_words), _phrase_places(of_words), F.lit(None))).cast(row)
    others = F.transform(_grams(of_words), lambda g, i: F.struct(g, F.lit(None), F.lit(None), F.when(
        g.isin(known_grams), F.slice(of_words, F.greatest(i - _REACH, F.lit(0)) + 1, 3 * _REACH)))).cast(row)
    grams = words.select("doc_id", "text_hash", F.posexplode(F.concat(document, others)).alias(
        "at", "row")).select("doc_id", "text_hash", "at", "row.*")
    known = F.broadcast(notice_grams)  # its size is that of the notices above
    matched = grams.join(known, F.col("gram") == F.col("notice_gram"), "left").where(
        F.col("notice").isNotNull() | (F.col("at") == 0))
    votes = matched.groupBy(
        "doc_id", "text_hash", F.coalesce("notice", F.lit("")).alias("notice"),
        (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
            F.count("*").alias("copies"), F.max("n_words").alias("n_words"),
            F.first("places").alias("places"),
            (F.min("at") - 1).alias("first"), (F.max("at") + GRAM - 2).alias("last"),
            F.min_by(F.struct("notice_at", "around"), "at").alias("start"))
    by_diagonal = Window.partitionBy("doc_id", "text_hash", "notice").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    merged = votes.withColumn("new", (F.coalesce(shift, F.lit(0)) > LARGEST_SHIFT).cast("int"))
    merged = merged.withColumn("copy", F.sum("new").over(by_diagonal)).groupBy(
        "doc_id", "text_hash", "notice", "copy").agg(
            F.max("copies").alias("copies"), F.first("n_words").alias("n_words"),
            F.first("places").alias("places"), F.min("first").alias("first"),
            F.max("last").alias("last"), F.min_by("start", "first").alias("start"),
            (F.max("diagonal") - F.min("diagonal")).alias("shifted"))
    # The place where the whole notice would be, within the words around its first match.
    begin = F.greatest(F.col("first") - F.col("start.notice_at") - LARGEST_SHIFT, F.lit(0))
    place = F.slice("start.around", (begin - F.greatest(F.col("first") - _REACH, F.lit(0)) + 1).cast("int"),
                    (F.col("notice_size") + F.col("shifted") + 2 * LARGEST_SHIFT).cast("int"))
    merged = merged.join(F.broadcast(_notice_places(docs.sparkSession)), "notice", "left").withColumn(
        "matching", F.when(F.col("notice") != "", _words_in_order(place))).withColumn(
            "cover", F.col("matching") / F.col("notice_size"))
    found = (F.col("notice") != "") & (F.col("cover") >= LEAST_COVER)
    document = F.col("notice") == ""
    per_document = merged.groupBy("doc_id", "text_hash").agg(
        F.max(F.when(document, F.col("copies"))).alias("copies"),
        F.max("n_words").cast("long").alias("n_words"),
        F.first(F.when(document, F.col("places")), ignorenulls=True).alias("places"),
        F.array_sort(F.collect_list(F.when(found, F.struct(
            F.col("notice").alias("label"), "cover", "first", "last", "matching")))).alias("notices"))
    return per_document.withColumn("notices", _best_at_place(F.col("notices"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("_copy", "copies")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and notices.

    ``score`` is 1 with a phrase, otherwise the largest share of a notice found.
    """
    found = find_licenses(read_table(spark, folder, DOCUMENTS))
    starts = F.transform("places", lambda p: p["start"])
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    notices = F.transform("notices", lambda n: n["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(
            "notices", lambda n: n["cover"])), F.lit(0.0))).alias("score"))
