"""License notices in documents, found by an exact set-similarity join.

Documents are cut into overlapping blocks of words, and a block matches a notice
when it holds at least ``CONTAINMENT`` of the notice's distinct words.  A block
can only do so if it holds one of the notice's rarest words, so the words of the
notices are ordered by the number of documents that hold them, and blocks and
notices are joined on these prefixes.  The filters that follow drop blocks that
are too short, and those that begin or end too far from the shared word for
enough words to be left; the remaining blocks are counted exactly.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.sources.workspace import stored

CONTAINMENT = 0.8
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common license notices.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    ),
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial International License",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
}

#: Short statements that put a work under a license.  A block must hold all their words.
STATEMENTS = {
    "gpl": "under the GNU General Public License",
    "bsd": "under the BSD License",
    "mpl-2": "under the Mozilla Public License 2",
}


def _distinct(text: str) -> list[str]:
    return list(dict.fromkeys(w for w in re.split(_SEPARATORS, text.lower()) if w))


#: Label, distinct words and the number of them that a block must hold, for every notice and statement.
TEMPLATES = [(label, _distinct(text), math.ceil(CONTAINMENT * len(_distinct(text)))) for label, text in NOTICES.items()] + [
    (label, _distinct(text), len(_distinct(text))) for label, text in STATEMENTS.items()
]

#: Words that a block needs to match the longest notice, with as many around them.
BLOCK = max(len(re.split(_SEPARATORS, text)) for text in NOTICES.values())


def _words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of all characters outside ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _literals(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _starts(words: Column, phrase: str) -> Column:
    """Positions, from 0, where the phrase's words stand in a row."""
    sought = list(enumerate(phrase.split(" ")))
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(Column.__and__, [F.get(words, i + k) == word for k, word in sought]))


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Word counts, phrase positions and notice words per document; all words only where a notice may be."""
    vocabulary = sorted({w for _, own, _ in TEMPLATES for w in own} | {w for text in PHRASES for w in _distinct(text)})
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), _words(F.col(text_col)).alias("words"))
    found = found.withColumn("known", F.array_intersect("words", _literals(vocabulary)))

    def places(phrase: str, label: str) -> Column:
        there = F.size(F.array_except(_literals(phrase.split(" ")), "known")) == 0
        named = F.transform(_starts(F.col("words"), phrase), lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
        return F.when(there, named).otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))

    enough = [F.size(F.array_intersect("known", _literals(own))) >= need for _, own, need in TEMPLATES]
    return found.select(
        "id",
        "print",
        F.size("words").cast("long").alias("n_words"),
        F.concat(*[places(phrase, label) for phrase, label in PHRASES.items()]).alias("places"),
        "known",
        F.when(reduce(Column.__or__, enough), F.col("words")).alias("words"),
    )


def _matches(scanned: DataFrame) -> DataFrame:
    """Each block with every notice that reaches the threshold, but only the closest of one family."""
    spark = scanned.sparkSession
    # one row per word of the notices at most, whatever the corpus
    counts = dict(scanned.select(F.explode("known").alias("word")).groupBy("word").count().collect())
    order = sorted(counts, key=lambda w: (counts[w], w))
    rows = []
    for label, words, need in TEMPLATES:
        own = sorted(words, key=lambda w: (counts.get(w, 0), w))
        rows += [(word, label, own, need, len(own) - place) for place, word in enumerate(own[: len(own) - need + 1])]
    prefixes = spark.createDataFrame(rows, "word string, label string, notice array<string>, need int, notice_left int")

    last = F.greatest(F.lit(0), F.ceil((F.size("words") - 2 * BLOCK) / BLOCK)).cast("int")
    blocks = (
        scanned.where("words is not null")
        .select("id", "print", "words", F.explode(F.sequence(F.lit(0), last)).alias("block"))
        # a block's notice words, the rarest first
        .select("id", "print", (F.col("block") * BLOCK).alias("start"), F.array_intersect(_literals(order), F.slice("words", F.col("block") * BLOCK + 1, 2 * BLOCK)).alias("own"))
        .select("*", F.posexplode("own").alias("place", "word"))
    )
    left = F.least("notice_left", F.size("own") - F.col("place"))
    share = F.size(F.array_intersect("own", "notice"))
    return (
        blocks.join(prefixes, "word")
        .where((F.size("own") >= F.col("need")) & (left >= F.col("need")))
        .where(share >= F.col("need"))
        .select("id", "print", "start", "label", F.struct((share / F.size("notice")).alias("containment"), F.size("notice").alias("size")).alias("match"))
        .distinct()
        # the Creative Commons notices share most words, and the shorter ones stand in the longer ones whole:
        # the closest counts, then the longest, also against blocks that hold only a part of the statement
        .withColumn("family", F.when(F.col("label").startswith("cc-"), "cc").otherwise(F.col("label")))
        .withColumn("closest", F.max("match").over(Window.partitionBy("id", "print", "family").orderBy("start").rangeBetween(-BLOCK, BLOCK)))
        .where("match = closest")
        .select("id", "print", "start", "label", "match.containment")
    )


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that each document names or quotes.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``places`` (word
    position and label of every phrase in ``PHRASES``), ``notices`` (first word
    of the block, label and containment of every match with ``NOTICES`` or
    ``STATEMENTS``).  Null and empty texts have no words and no matches; rows
    that repeat id and text get the same result.  Other columns are ignored.
    """
    scanned = stored(_scanned(docs, id_col, text_col), "licenses")
    found = (
        _matches(scanned)
        .groupBy(F.col("id").alias("quoting"), F.col("print").alias("quoting_print"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "label", "containment"))).alias("notices"))
    )
    same = F.col("id").eqNullSafe(F.col("quoting")) & (F.col("print") == F.col("quoting_print"))
    empty = F.array().cast(found.schema["notices"].dataType)
    return scanned.join(found, same, "left").select("id", "n_words", "places", F.coalesce("notices", empty).alias("notices"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its license phrases, and all licenses that it names or quotes."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named, quoted = F.col("places.label"), F.col("notices.label")
    return license_mentions(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
    )
