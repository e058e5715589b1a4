"""Find licence notices in texts by MinHash bands over text windows.

Texts and licence templates are compared by their shingles, runs of five
words. For each template, a text is read in windows twice as long as the
template, each starting where the one before is half over, so that any notice
lies in one window whole. A window is compared with a template only if they
agree in a band: under one of many hash orders, the smallest shingle of both
is the same. What agrees is then checked exactly: the share of the template's
shingles that the window contains.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.words import let

SHINGLE_WORDS = 5
#: Largest chance that a notice at the least containment agrees in no band.
MISSED = 1e-6

#: Notices and characteristic sentences of common licences. The name's first
#: word is the licence; what follows tells several texts of one licence apart.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "GPL": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL": "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "CC0-1.0": "Released under the Creative Commons CC0 1.0 Universal public domain dedication.",
}
#: GNU licences by name and version.
GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
NOTICES |= {code: f"licensed under the GNU {name} Public License, version {version}." for code, name, version in GNU}
NOTICES |= {f"{code} header": f"the GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License, or"
            for code, name, version in GNU}
#: Creative Commons licences by their conditions, and the versions in use.
CONDITIONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
              "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
VERSIONS = {"3.0": "Unported", "4.0": "International"}
NOTICES |= {f"CC-{code}-{v}": f"Licensed under CC {code} {v}." for code in CONDITIONS for v in VERSIONS}
NOTICES |= {f"CC-{code}-{v} notice": f"licensed under a Creative Commons {name} {v} {kind} License."
            for code, name in CONDITIONS.items() for v, kind in VERSIONS.items()}


def shingles(text: Column, with_number: bool = False) -> Column:
    """Hashes of all runs of five words, in order, or only of those that hold a
    number. Words are runs of letters and digits in lower case; fewer than five
    give no shingle."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1)
        if with_number:
            starts = F.filter(starts, lambda i: F.exists(F.slice(w, i, SHINGLE_WORDS), lambda x: x.rlike("[0-9]")))
        return F.when(F.size(w) < SHINGLE_WORDS, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))

    return let(found, runs)


def band_count(containment: float) -> int:
    """Bands needed so that a notice is missed with a chance of ``MISSED`` at
    most. A window has two template lengths; it and the template have at least
    containment / (3 - containment) of their shingles in common."""
    return math.ceil(math.log(MISSED) / math.log(1 - containment / (3 - containment)))


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, containment: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices per document: ``doc_id, license, containment, place``.

    One row for each document row and licence of which a window of the text
    holds at least ``containment`` of a template's shingles, and all of those
    with a number, so that versions are not taken for each other.
    ``containment`` and ``place`` (a word number near the notice, from 0) are
    those of its best window. Texts without a notice, null and empty ones have
    no row. ``templates`` are named by their licence; more than one of a licence
    are told apart by something after a space. Each needs five words at least; a
    shorter one raises an error.

    Only the templates are sent along with the tasks. A window can agree in a
    band only where the template's smallest shingle stands, so only windows
    around such places are hashed.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame(list(templates.items()), "name string, notice string")
             .select(F.split("name", " ")[0].alias("license"), F.array_distinct(shingles(F.col("notice"))).alias("wanted"),
                     shingles(F.col("notice"), with_number=True).alias("numbers"))
             .withColumn("length", F.size("wanted")).withColumn("template", F.monotonically_increasing_id()))
    bands = known.select("*", F.explode(F.sequence(F.lit(1), F.lit(band_count(containment)))).alias("band"))
    smallest = F.array_min(F.transform("wanted", lambda x: F.struct(F.xxhash64(F.col("band"), x).alias("rank"), x.alias("shingle"))))
    rows = (bands.withColumn("least", smallest).groupBy("template", "license", "wanted", "numbers", "length", "least.shingle")
            .agg(F.collect_list(F.struct("band", "least.rank")).alias("bands")).drop("template").collect())
    if any(not r.length for r in rows):
        raise ValueError(f"a template has fewer than {SHINGLE_WORDS} words")
    table = F.broadcast(spark.createDataFrame(
        rows, "license string, wanted array<bigint>, numbers array<bigint>, length int, shingle bigint, bands array<struct<band:int,rank:bigint>>"))
    minima = sorted({r.shingle for r in rows})
    reach = 2 * max((r.length for r in rows), default=0)

    # the row's number tells equal documents apart, within this one pass
    hashed = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                         shingles(F.col(text_col)).alias("text_shingles")).where(F.exists("text_shingles", lambda x: x.isin(minima)))
    # each place takes along only the part of the text that its windows can cover
    places = F.filter(F.transform("text_shingles", lambda x, i: F.when(x.isin(minima), i)), lambda i: i.isNotNull())
    first = lambda at: F.greatest(at - reach, F.lit(0))
    hits = F.transform(places, lambda at: F.struct(
        at.alias("at"), F.element_at("text_shingles", at + 1).alias("shingle"), first(at).alias("first"),
        F.slice("text_shingles", first(at) + 1, 2 * reach).alias("part")))
    placed = hashed.select("doc_id", "row", F.explode(hits).alias("hit")).select("doc_id", "row", "hit.*").join(table, "shingle")
    number = F.floor(F.col("at") / F.col("length")).cast("int")
    start = F.col("number") * F.col("length")
    windows = (placed.withColumn("number", F.explode(F.array(number, number - 1))).where(F.col("number") >= 0)
               .withColumn("window", F.slice("part", F.greatest(start - F.col("first"), F.lit(0)) + 1, 2 * F.col("length"))))
    agrees = F.exists("bands", lambda b: F.array_min(F.transform("window", lambda x: F.xxhash64(b["band"], x))) == b["rank"])
    share = F.size(F.array_intersect("wanted", "window")) / F.col("length")
    return (windows.where(agrees).withColumn("share", share)
            .where((F.col("share") >= containment) & (F.size(F.array_except("numbers", "window")) == 0))
            .groupBy("doc_id", "row", "license").agg(F.max(F.struct("share", (-start).alias("place"))).alias("best"))
            .select("doc_id", "license", F.col("best.share").alias("containment"), (-F.col("best.place")).alias("place")))
