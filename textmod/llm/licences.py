"""Licences named in documents, by diagonal voting over word three-grams.

Every three consecutive words of every text are looked up among those of the licence phrases and
notices.  A match of text word *i* with notice word *j* is a vote for the diagonal *i - j*: the place
where the notice would start.  A phrase stands in the text wherever all of its three-grams vote for
one diagonal.  For notices, diagonals up to two words apart are merged, as a word put in or left out
moves the rest of the notice to the next one, and the merged span is accepted if enough of the notice
is there within the notice's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.llm.words import text_key, window_hash, word_places, words_of
from textmod.operators.joins import broadcast_if_small
from textmod.session import stored
from textmod.tables import read_table

#: Phrases that name a licence wherever their words stand one after another.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Sentences of licence notices, which may be changed a little.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    *[(label, f"gnu {name} license as published by the free software foundation {version}") for label, name, version in [
        ("gpl-2", "general public", "either version 2"), ("gpl-2", "general public", "version 2"),
        ("gpl-3", "general public", "either version 3"), ("gpl-3", "general public", "version 3"),
        ("lgpl-2.1", "lesser general public", "either version 2 1"), ("lgpl-3", "lesser general public", "either version 3"),
        ("agpl-3", "affero general public", "either version 3")]],
    ("lgpl-3", "gnu lesser general public license version 3"),
    ("agpl-3", "gnu affero general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
]
GRAM = 3
#: Notices of at least this many three-grams may lack a fifth of them; shorter ones must be whole.
LONG_NOTICE = 15
NEIGHBOURS = 2


def _notice_grams(spark: SparkSession, more: DataFrame | None) -> DataFrame:
    """A row per three-gram of the fixed lists above (a few hundred) and of the texts in ``more``."""
    rows = [(str(n), label, phrase in PHRASES, text.split())
            for n, phrase in enumerate(PHRASES + NOTICES) for label, text in [phrase]]
    notices = spark.createDataFrame(rows, "notice string, label string, is_phrase boolean, notice_words array<string>")
    if more is not None:
        notices = notices.unionByName(more.select(text_key(F.concat_ws(" ", "label", "text")).alias("notice"), "label", F.lit(False).alias("is_phrase"),
                                                  words_of(F.col("text")).alias("notice_words")).where(F.size("notice_words") >= GRAM).distinct())
    return (word_places(notices, GRAM, "notice_words")
            .select("notice", "label", "is_phrase", F.col("at").alias("notice_at"),
                    window_hash(range(GRAM), "notice_words").alias("window"),
                    (F.size("notice_words") - GRAM + 1).alias("grams"),
                    *[F.get("notice_words", F.col("at") + i).alias(f"w{i}") for i in range(GRAM)]))


def licence_spans(docs: DataFrame, text: str = "text", licences: DataFrame | None = None) -> DataFrame:
    """Where licences stand: ``text_key, label, is_phrase, first_word, words, score``, one row per
    place and distinct text.  ``score`` is the share of the phrase or notice that is there; spans of
    notices that have too little of it are left out.  ``licences`` (``label, text``) adds notices, such as whole licence texts."""
    texts = docs.select(text_key(F.col(text)).alias("text_key"), words_of(F.col(text)).alias("words"))
    grams = _notice_grams(docs.sparkSession, licences)
    grams = F.broadcast(grams) if licences is None else broadcast_if_small(stored(grams, "licence-grams"))
    same_words = [F.get("words", F.col("at") + i) == F.col(f"w{i}") for i in range(GRAM)]
    votes = (word_places(texts, GRAM).withColumn("window", window_hash(range(GRAM)))
             .join(grams, "window")
             .where(same_words[0] & same_words[1] & same_words[2])
             .select("text_key", "notice", "label", "is_phrase", "grams", "notice_at",
                     (F.col("at") - F.col("notice_at")).alias("diagonal")).distinct())
    of_notice = ["text_key", "notice", "label", "is_phrase", "grams"]
    diagonals = votes.groupBy(*of_notice, "diagonal").agg(F.collect_set("notice_at").alias("found"))

    phrases = (diagonals.where(F.col("is_phrase") & (F.size("found") == F.col("grams")))
               .select("text_key", "label", "is_phrase", F.col("diagonal").alias("first_word"),
                       (F.col("grams") + GRAM - 1).alias("words"), F.lit(1.0).alias("score")))

    in_order = Window.partitionBy("text_key", "notice").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > NEIGHBOURS, F.lit(True))
    merged = (diagonals.where(~F.col("is_phrase")).withColumn("far", far.cast("int"))
              .withColumn("span", F.sum("far").over(in_order))
              .groupBy(*of_notice, "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
                   F.min(F.col("diagonal") + F.array_min("found")).alias("first_word"),
                   F.max(F.col("diagonal") + F.array_max("found")).alias("last_gram")))
    needed = F.when(F.col("grams") >= LONG_NOTICE, F.ceil(F.col("grams") * 0.8)).otherwise(F.col("grams"))
    length = F.col("last_gram") - F.col("first_word") + GRAM
    notices = (merged.where((F.size("found") >= needed) & (length <= 1.25 * (F.col("grams") + GRAM - 1)))
               .select("text_key", "label", "is_phrase", "first_word", length.alias("words"),
                       (F.size("found") / F.col("grams")).alias("score")))
    return phrases.union(notices)


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", licences: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are their smallest
    and largest start (null without one).  ``base_labels`` names their licences, ``labels`` those of
    the notices too, sorted and comma-joined.  ``score`` is the best share of a phrase or notice found,
    0 if none.  ``licences`` (``label, text``) adds licence texts to look for.  Null texts count as empty; repeated rows and rows
    without an id get their own row, and an empty table gives an empty result."""
    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    phrase = F.col("is_phrase")
    found = stored(licence_spans(docs, text, licences).groupBy("text_key").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.max("score").alias("score")), "licence-spans")
    counted = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                          F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    return counted.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
