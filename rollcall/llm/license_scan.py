"""Finds license names and license notices in documents by diagonal voting.

All rolling word pairs and word fives of the documents are joined to the positions that
they have in the templates. A hit votes for its diagonal, the document position minus the
template position: an intact copy puts all its votes on one diagonal, an edited copy on
neighbouring ones. Neighbours are merged, and a span counts if enough of its template is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names that count wherever their words stand consecutively: words, label.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
#: Standard notices that projects copy into their files, and their labels.
NOTICES = [
    (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "apache",
    ),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "mit",
    ),
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "gpl",
    ),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "bsd",
    ),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
]
PHRASE_GRAM, NOTICE_GRAM = 2, 5
#: How far an edit may shift the rest of a notice, in words, and the share of a notice that must be there.
SHIFT = 4
COVERAGE = 0.5


def words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``at``, ``kind`` (0 or 1) and ``gram`` for all rolling word pairs and fives of ``words``."""
    n = F.size("words")
    shifted = [F.slice("words", i + 1, n).alias(f"w{i}") for i in range(NOTICE_GRAM)]
    rolling = df.where(n > 0).select(*keys, F.inline(F.arrays_zip(F.sequence(F.lit(0), n - 1).alias("at"), *shifted)))
    hashes = [
        F.when(F.col(f"w{k - 1}").isNotNull(), F.xxhash64(F.lit(k), *(f"w{i}" for i in range(k)))) for k in (PHRASE_GRAM, NOTICE_GRAM)
    ]
    return rolling.select(*keys, "at", F.posexplode(F.array(*hashes)).alias("kind", "gram")).where("gram is not null")


def template_grams(spark: SparkSession) -> DataFrame:
    """The grams of the templates above with their ``place``: pairs for names, fives for notices."""
    rows = [(i, text, label, i < len(PHRASES)) for i, (text, label) in enumerate(PHRASES + NOTICES)]
    templates = spark.createDataFrame(rows, "template int, text string, label string, phrase boolean")
    keys = ["template", "label", "phrase", "n_words"]
    sized = templates.withColumn("words", words(F.col("text"))).withColumn("n_words", F.size("words"))
    grams = _grams(sized, keys).where(F.col("phrase") == (F.col("kind") == 0)).withColumnRenamed("at", "place")
    width = F.when(F.col("phrase"), PHRASE_GRAM).otherwise(NOTICE_GRAM)
    return grams.withColumn("votes_wanted", F.col("n_words") - width + 1).drop("kind")


def find_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Spans of license text: ``key``, ``text_hash``, ``label``, ``phrase``, ``first_word``, ``coverage``.

    ``docs`` has the key, ``text_hash`` (to tell rows apart that share a key) and ``words``.
    ``phrase`` marks exact places of a name of ``PHRASES``; the other spans hold the share
    ``coverage`` of a notice. Repeated rows give the same spans once.
    """
    templates = F.broadcast(template_grams(docs.sparkSession))  # as many rows as the constants above have words
    spot = [key, "text_hash", "template", "label", "phrase", "n_words", "votes_wanted"]
    diagonals = (
        _grams(docs.select(key, "text_hash", "words"), [key, "text_hash"])
        .join(templates, "gram")
        .groupBy(*spot, (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count_distinct("place").alias("votes"), F.min("at").alias("start"), F.max("at").alias("end"))
    )
    along = Window.partitionBy(key, "text_hash", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(SHIFT)
    merged = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy(*spot, "span")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("first_word"), F.max("end").alias("end"))
    )
    coverage = F.least(F.lit(1.0), F.col("votes") / F.col("votes_wanted"))
    intact = F.when(F.col("phrase"), F.col("votes") == F.col("votes_wanted")).otherwise(
        (coverage >= COVERAGE) & (F.col("end") - F.col("first_word") < 2 * F.col("n_words"))
    )
    return merged.where(intact).select(key, "text_hash", "label", "phrase", "first_word", coverage.alias("coverage"))


def license_report(docs: DataFrame) -> DataFrame:
    """A row for each document with its license labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the names alone,
    ``labels`` also of the notices; ``score`` is the largest share of a template found, 0
    without any. Null and empty texts have no words and no labels.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), words(text).alias("words"))
    base = F.col("phrase")
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = find_licenses(rows).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("coverage").alias("score"),
    )
    counted = rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return (
        counted.join(found, same, "left")
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
