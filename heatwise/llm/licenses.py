"""Licences of files: TF-IDF cosine of headers and licence files to templates, then inheritance
from the nearest directory above that has a licence file.

Only DataFrame functions run here. A file's vector is sparse: a row per word that one of the
templates holds, so texts shrink to a few words before the first shuffle.

``TEMPLATES`` has the notices by which licences are declared. To recognise full licence texts as well,
add those from a folder with :func:`read_templates`.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by which common licences are declared.
TEMPLATES = {
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy "
    "of this software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
    "License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: you "
    "can redistribute it and/or modify it",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. Creative Commons Attribution-NonCommercial 4.0 International",
    "CC-BY-4.0": "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted under "
    "the BSD License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
NOTICE_LINE = r"(?i)licen[cs]e|copyright|redistribut|permission is hereby|creative commons"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][\w.-]+)?$"


# Words of any English text; they would make every long text resemble the wordiest notice.
COMMON_WORDS = (
    "a all an and any are as at be by can do each for from has have if in is it its may must no not of on or other shall such "
    "that the their there these they this those to under use was which will with without would you your"
).split()


def read_templates(spark: SparkSession, folder: str) -> dict[str, str]:
    """The licence texts in a folder, one file each, by file name without the ending ``.txt``."""
    files = spark.read.text(folder, wholetext=True).select(F.input_file_name().alias("path"), "value")
    return {unquote(row["path"].rsplit("/", 1)[1]).removesuffix(".txt"): row["value"] for row in files.collect()}


def _words(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"), F.lit(1))
    return F.filter(words, lambda word: ~word.isin(COMMON_WORDS))


def _template_vectors(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """(word, license, weight): unit TF-IDF vectors of the templates, with each word's ``idf``."""
    rows = spark.createDataFrame(list(templates.items()), "license string, notice string")
    terms = rows.select("license", F.explode(_words(F.col("notice"))).alias("word")).groupBy("license", "word").agg(F.count("*").alias("tf"))
    uses = terms.groupBy("word").agg((F.log(F.lit((1.0 + len(templates))) / (1.0 + F.count("*"))) + 1).alias("idf"))
    terms = terms.join(uses, "word").withColumn("raw", F.col("tf") * F.col("idf"))
    norms = terms.groupBy("license").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return terms.join(norms, "license").select("word", "license", "idf", (F.col("raw") / F.col("norm")).alias("weight"))


def match_templates(notices: DataFrame, templates: dict[str, str], least: float) -> DataFrame:
    """(file, license, score): the template nearest to each notice by cosine, if ``least`` or more.
    Ties go to the first licence by name."""
    vectors = F.broadcast(_template_vectors(notices.sparkSession, templates))  # a row per template word
    terms = notices.select("file", F.explode(_words(F.col("notice"))).alias("word")).groupBy("file", "word").agg(F.count("*").alias("tf"))
    idf = F.broadcast(vectors.select("word", "idf").distinct())
    unknown = F.lit(1.0)  # words of no template lengthen the vector a little
    terms = terms.join(idf, "word", "left").withColumn("raw", F.col("tf") * F.coalesce("idf", unknown))
    norms = terms.groupBy("file").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    products = terms.join(vectors.drop("idf"), "word").groupBy("file", "license").agg(F.sum(F.col("raw") * F.col("weight")).alias("product"))
    scores = products.join(norms, "file").select("file", "license", (F.col("product") / F.col("norm")).alias("score"))
    best = scores.where(F.col("score") >= least).groupBy("file").agg(F.min(F.struct((-F.col("score")).alias("minus"), "license")).alias("best"))
    return best.select("file", "best.license", (-F.col("best.minus")).alias("score"))


def _nearest_above(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """(folder, license, inherited_from): by the deepest licence file at or above each folder."""
    steps = F.split("folder", "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = folders.select("folder", F.explode(F.array_union(paths, F.array(F.lit("")))).alias("at"))  # "" is the root
    found = above.join(licensed, "at").groupBy("folder").agg(
        F.max(F.struct(F.length("at").alias("depth"), "license", "path")).alias("near")
    )
    return found.select("folder", F.col("near.license").alias("inherited"), F.col("near.path").alias("inherited_from"))


def license_scan(
    files: DataFrame, path_column: str = "path", text_column: str = "text", templates: dict[str, str] = TEMPLATES, least: float = 0.35
) -> DataFrame:
    """The licence of every file: ``path``, ``license``, ``score`` (cosine to its template),
    ``origin`` and ``inherited_from``.

    ``origin`` is "own" where the file's notice lines match a template (for a licence file, its
    whole text), "inherited" where the nearest licence file at or above its directory decides,
    and null, with a null licence, where neither is found or that file matches no template. Null texts have no notice, null
    paths inherit nothing. Repeated rows stay, each with the result for itself.
    """
    files = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    is_licence = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    lines = F.array_join(F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE_LINE)), "\n")
    notices = files.select(
        "path", is_licence.alias("is_licence"), F.coalesce(F.when(is_licence, F.col("text")).otherwise(lines), F.lit("")).alias("notice")
    )
    notices = notices.withColumn("file", F.when(F.col("notice") != "", F.sha2("notice", 256)))
    own = match_templates(notices.where("file is not null").select("file", "notice").distinct(), templates, least)
    notices = notices.withColumn("speaks", F.col("file").isNotNull())
    notices = notices.withColumn("file", F.coalesce("file", F.concat(F.lit("none "), F.hash("path"))))  # spreads files without notice
    matched = notices.drop("notice").join(own, "file", "left").drop("file")
    matched = matched.withColumn("folder", F.regexp_replace("path", r"/?[^/]*$", ""))

    # A licence file of unknown terms keeps its folder from inheriting others.
    licensed = matched.where("is_licence and speaks").groupBy(F.col("folder").alias("at")).agg(
        F.min(F.struct(F.col("license").isNull().alias("unknown"), "path", "license")).alias("first")
    )
    licensed = licensed.select("at", "first.path", "first.license")
    open_folders = matched.where("license is null and folder is not null").select("folder").distinct()
    result = matched.join(_nearest_above(open_folders, licensed), "folder", "left")
    inherits = F.col("license").isNull() & F.col("inherited").isNotNull()
    return result.select(
        "path",
        F.coalesce("license", "inherited").alias("license"),
        "score",
        F.when(F.col("license").isNotNull(), "own").when(inherits, "inherited").alias("origin"),
        F.when(inherits, F.col("inherited_from")).alias("inherited_from"),
    )
