"""Licenses named or quoted in texts, by diagonal voting on pairs of neighbouring words.

Every pair of neighbouring words of every text is joined to the places where it stands in the license names and
notices below.  Pairs of one quotation share the difference between both places, their diagonal, so votes are counted
by diagonal.  A name must stand there word for word.  A notice may have lost, gained or changed words, which
moves the rest to a neighbouring diagonal: such diagonals are merged and the span counts if it holds most of the notice.

Votes are bits, one for each pair of a notice, so repeated rows vote no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names whose places are counted.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Names that only add a label.
MORE_NAMES = [
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("bsd", "bsd license"),
    ("isc", "isc license"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0 1 0"),
]
# Telling sentences of the licenses themselves, for texts that quote a license without naming it.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files to deal in the software without restriction"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "you must give appropriate credit provide a link to the license and indicate if changes were made"),
]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of texts with A-Z in lower case
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Pairs of two of these words stand everywhere and don't vote.
FREQUENT = ["a", "and", "any", "are", "at", "be", "for", "if", "in", "is", "it", "may", "of", "on", "or", "that", "the", "this", "to",
            "use", "with", "you"]
SHIFT = 3  # words lost or gained at one place of a notice
ENOUGH = 0.7  # of a notice's votes


def word_pairs(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """``keep``, and for each pair of neighbouring words ``place`` (from 0), ``word`` and ``next``."""
    # The Kelvin sign is the one other character whose lower case is a letter from a to z.
    lowered = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u0138")))
    words = df.select(*keep, F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("word"))
    pairs = words.select(*keep, "word", F.slice("word", 2, F.greatest(F.size("word") - 1, F.lit(0))).alias("next"))
    pairs = pairs.select(*keep, F.posexplode(F.arrays_zip("word", "next")).alias("place", "pair"))
    return pairs.select(*keep, "place", "pair.word", "pair.next").where("next is not null")


def templates(spark: SparkSession) -> DataFrame:
    """A row for each voting pair of each name and notice; a few hundred rows, whatever the texts."""
    kinds = [("counted", NAMES), ("name", MORE_NAMES), ("notice", NOTICES)]
    rows = [F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("label"), F.lit(text).alias("template"))
            for kind, known in kinds for label, text in known]
    pairs = word_pairs(spark.range(1).select(F.inline(F.array(*rows))), "template", "kind", "label", "template")
    pairs = pairs.where(~(F.col("word").isin(FREQUENT) & F.col("next").isin(FREQUENT)))
    return pairs.withColumnRenamed("place", "at").withColumn("votes", F.count("*").over(Window.partitionBy("kind", "template")))


def text_key(text: str = "text") -> Column:
    return F.md5(F.col(text).cast("binary"))


def license_spans(docs: DataFrame) -> DataFrame:
    """``text_key``, ``kind``, ``label``, ``start`` (word, from 0) and ``share`` of the votes, for each license found in a text.

    ``kind`` is counted or name for a name that stands there word for word, and notice for a quotation.
    Equal texts have one result.
    """
    pairs = word_pairs(docs.select("text").withColumn("text_key", text_key()), "text", "text_key").withColumn("pair", F.xxhash64("word", "next"))
    known = templates(docs.sparkSession).withColumn("pair", F.xxhash64("word", "next"))
    votes = pairs.alias("t").join(F.broadcast(known.alias("k")), F.expr("t.pair = k.pair and t.word = k.word and t.next = k.next"))
    diagonals = (votes.groupBy("text_key", "kind", "label", "template", "votes", (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("seen")))
    in_order = Window.partitionBy("text_key", "kind", "template").orderBy("diagonal")
    apart = F.when(F.col("kind") == "notice", F.col("diagonal") - F.lag("diagonal").over(in_order) > SHIFT).otherwise(True)
    spans = (diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("opens").over(in_order))
             .groupBy("text_key", "kind", "label", "template", "votes", "span")
             .agg(F.bit_count(F.bit_or("seen")).alias("seen"), F.min("diagonal").cast("long").alias("start")))
    share = F.col("seen") / F.col("votes")
    return spans.where(share >= F.when(F.col("kind") == "notice", ENOUGH).otherwise(1.0)).select(
        "text_key", "kind", "label", F.greatest("start", F.lit(0)).alias("start"), share.alias("share"))


def license_report(docs: DataFrame) -> DataFrame:
    """Licenses of every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the counted names; ``labels`` of all that was
    found; ``score``, the best share of votes (0 without a license).  Null and empty texts have no words and no licenses.
    """
    counted = F.col("kind") == "counted"
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = license_spans(docs).groupBy("text_key").agg(
        F.count_if(counted).alias("n_base"), F.min(F.when(counted, F.col("start"))).alias("first_word"),
        F.max(F.when(counted, F.col("start"))).alias("last_word"), joined(F.when(counted, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    rows = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(ANY_WORD)), F.lit(0)).cast("long").alias("n_words"), text_key().alias("text_key"))
    return rows.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
