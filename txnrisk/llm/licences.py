"""Licence notices in files, found by the rarest licence words and their positions.

Each sentence of a known notice is indexed by its rarer words: those that few other licences
share, or else its rarest. Numbers are left to the check of the key phrase. A file's
licence words vote for a notice and a place: word 12 of the file, being word 5 of a notice,
says that the notice begins at word 7. Where enough rare words agree on notice and place, the
notice's key phrase must stand there word for word. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence, wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences of licence notices, headers and short forms. The words between asterisks must be there as they stand.
NOTICES = {
    "agpl": ("*gnu affero general public license*", "*gnu agpl*"),
    "apache-2.0": (
        "*licensed under the apache license version 2 0* the license you may not use this file except in compliance",
        "you may obtain a copy of the license at http www *apache org licenses license 2 0*",
        "unless required by applicable law or agreed to in writing *software distributed under the license is distributed on an as is basis*",
        "*apache license version 2 0*", "*apache license 2 0*", "*apache 2 0 license*", "*spdx license identifier apache 2 0*"),
    "bsd": (
        "*redistribution and use in source and binary forms* with or without modification are permitted provided",
        "*redistributions of source code must retain the above copyright notice* this list of conditions and the following disclaimer",
        "*redistributions in binary form must reproduce the above copyright notice* this list of conditions and the following disclaimer",
        "*bsd 2 clause*", "*bsd 3 clause*", "*2 clause bsd*", "*3 clause bsd*", "*bsd license*"),
    "cc0": ("*cc0 1 0*", "*creativecommons org publicdomain zero 1 0*", "*creative commons zero*"),
    "gpl-2.0": (
        "*gnu general public license as published by the free software foundation either version 2*",
        "*gnu general public license version 2*", "*gnu general public license v2*", "*gnu gpl version 2*", "*gnu gpl v2*", "*gplv2*",
        "*spdx license identifier gpl 2 0*"),
    "gpl-3.0": (
        "*gnu general public license as published by the free software foundation either version 3*",
        "*gnu general public license version 3*", "*gnu general public license v3*", "*gnu gpl version 3*", "*gnu gpl v3*", "*gplv3*",
        "*spdx license identifier gpl 3 0*"),
    "isc": (
        "*permission to use copy modify and or distribute this software* for any purpose with or without fee is hereby granted",
        "*permission to use copy modify and distribute this software* for any purpose with or without fee is hereby granted",
        "*isc license*"),
    "lgpl": (
        "*gnu lesser general public license*", "*gnu library general public license*", "*gnu lgpl*"),
    "mit-text": (
        "*permission is hereby granted free of charge to any person* obtaining a copy of this software and associated documentation files",
        "the above copyright notice and *this permission notice shall be included in all copies or substantial portions of the software*"),
    "mpl-2.0": (
        "this source code form is *subject to the terms of the mozilla public license* v 2 0",
        "*mozilla public license version 2 0*", "*mozilla public license 2 0*"),
    "unlicense": (
        "this is *free and unencumbered software released into the public domain*",
        "*anyone is free to copy modify publish use compile sell or distribute this software* either in source code form or as a compiled binary"),
}
# Creative Commons licences go by short name, full name and address, each with a version or the word "license".
_TERMS = {"by": ("attribution",), "by sa": ("attribution sharealike", "attribution share alike"),
          "by nd": ("attribution noderivatives", "attribution noderivs", "attribution no derivatives"),
          "by nc": ("attribution noncommercial", "attribution non commercial"),
          "by nc sa": ("attribution noncommercial sharealike", "attribution non commercial share alike"),
          "by nc nd": ("attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution non commercial no derivatives")}
NOTICES |= {f"cc-{short.replace(' ', '-')}": tuple(
    f"*{name} {end}*"
    for name in (f"cc {short}", f"creativecommons org licenses {short}", *(f"creative commons {terms}" for terms in names))
    for end in ("1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence", "international")) for short, names in _TERMS.items()}

#: A word is rare if the notices of at most so many licences have it.
RARE = 3
#: Share of a notice's rare words that must agree on its place.
LEAST_AGREEMENT = 0.5

# Words are runs of digits, letters and characters outside ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MENTION = r"(?i)licen[cs]e|redistribut|permission|public\W+domain|free to copy|creative\W*commons|\bcc\W+by\b|\bcc0|gpl|\bbsd\b"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _postings(spark: SparkSession) -> DataFrame:
    """The index: one row per rare word of a notice, with its place there and its share of the notice."""
    sentences = [(label, sentence) for label, found in NOTICES.items() for sentence in found]
    notices = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(number).alias("sentence"), F.lit(label).alias("notice"), F.lit(marked.split("*")[1]).alias("key"),
                 F.lit(marked.replace("*", "")).alias("text"))
        for number, (label, marked) in enumerate(sentences)])))
    words = notices.select("sentence", "notice", "key", F.size(F.split("text", " ")).alias("length"),
                           F.posexplode(F.split("text", " ")).alias("at", "word")).where("word RLIKE '[a-z]'")
    spread = words.groupBy("word").agg(F.countDistinct("notice").alias("notices"))
    known = words.join(F.broadcast(spread), "word")
    rarest = known.groupBy("sentence").agg(F.min("notices").alias("fewest"))
    rare = (known.join(F.broadcast(rarest), "sentence").where(F.col("notices") <= F.greatest(F.lit(RARE), "fewest"))
            .withColumn("weight", F.log(F.lit(len(NOTICES) + 1.0) / F.col("notices"))))
    totals = rare.groupBy("sentence").agg(F.sum("weight").alias("total"))
    return (rare.join(F.broadcast(totals), "sentence")
            .select("word", "sentence", "notice", "key", "length", "at", (F.col("weight") / F.col("total")).alias("share")))


def _candidates(texts: DataFrame) -> DataFrame:
    """Per distinct text: notices whose rare words agree on a place, not yet verified."""
    votes = (texts.select("text_id", F.posexplode("words").alias("place", "word"))
             .join(F.broadcast(_postings(texts.sparkSession)), "word")
             .select("text_id", "sentence", "notice", "key", "length", "at", "share", (F.col("place") - F.col("at")).alias("begins"))
             .distinct())  # copies of a text vote once
    agreed = (votes.groupBy("text_id", "sentence", "notice", "key", "length", "begins")
              .agg(F.sum("share").alias("agreement")).where(F.col("agreement") >= LEAST_AGREEMENT))
    return agreed.groupBy("text_id").agg(
        F.collect_list(F.struct("notice", "key", "length", "begins", "agreement")).alias("candidates"))


def _places(phrase: str) -> Column:
    """Where the phrase's words stand one after the other, counting words from 0."""
    here = " AND ".join(f"get(words, i + {n}) <=> '{word}'" for n, word in enumerate(phrase.split()))
    return F.expr(f"filter(sequence(0, size(words) - 1), i -> {here})")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in the whole ``text`` of every row of ``docs``.

    Per ``doc_id``: ``n_words``; ``n_base``, how many places name a licence, with the smallest
    and largest of them (in words from 0) as ``first_word`` and ``last_word``; the named
    licences in ``base_labels``; these and the notices found in ``labels``; and ``score``, 1
    where a licence is named, else the best agreement with a notice found, else 0. A null or
    empty text has no words and no licences. Repeated rows give repeated result rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mentions = text.rlike(_MENTION)
    plain = docs.where(~mentions).select("doc_id", F.regexp_count(text, F.lit(_WORD)).alias("n_words"))
    texts = docs.where(mentions).select(
        "doc_id", F.xxhash64(text).alias("text_id"),
        F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0)).alias("words"))
    named = texts.join(_candidates(texts), "text_id", "left").withColumns(
        {label: _places(phrase) for phrase, label in PHRASES.items()})
    found = F.expr("""filter(coalesce(candidates, array()), c -> contains(
        concat(' ', array_join(slice(words, greatest(c.begins, 0) + 1, c.length), ' '), ' '), concat(' ', c.key, ' ')))""")
    everywhere = F.concat(*[F.col(label) for label in PHRASES.values()])
    base_labels = F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES.values()]))
    named = named.select("doc_id", F.size("words").alias("n_words"), everywhere.alias("places"),
                         base_labels.alias("base"), found.alias("found"))
    scanned = named.unionByName(plain, allowMissingColumns=True)
    base, none = F.coalesce("base", F.array().cast("array<string>")), F.lit(0.0)
    notices = F.coalesce(F.col("found.notice"), F.array().cast("array<string>"))
    return scanned.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("found.agreement"), none))).alias("score"))
