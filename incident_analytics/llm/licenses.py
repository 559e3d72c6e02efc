"""Licence notices in documents: MinHash bands retrieve templates for text windows, shingles verify them.

A window has as many words as the template it is compared with, so that one that holds the notice
shares nearly all shingles with it. A licence can have several templates: headers, titles and notices. With ``HASHES`` bands of one hash each, a window that shares 70 % of the
shingles is missed once in 15,000 times. A window without any template's shingle can't agree in a band, so
only windows with enough such shingles are hashed. All steps are column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
HASHES = 8
#: Least share of a template's shingles that a window must hold.
MIN_CONTAINMENT = 0.8

#: Customary short notices of common licences.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_GNU_ONLY = "you can redistribute it and/or modify it under the terms of the GNU {} License version {} as published by the Free Software Foundation"
_CC = "licensed under a Creative Commons {} 4.0 International License"
#: Standard file headers, titles and typical sentences of licences, by the licence they stand for.
TEXTS = {
    "MIT": ["under the MIT License", "under the terms of the MIT License", "under an MIT license", "The MIT License (MIT)"],
    "MIT (grant)": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "under the Apache License 2.0", "under the Apache 2.0 license", "Apache License Version 2.0, January 2004",
    ],
    "GPL-3.0": [_GNU.format("General Public", 3), _GNU_ONLY.format("General Public", 3), "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": [_GNU.format("General Public", 2), _GNU_ONLY.format("General Public", 2), "GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": [_GNU.format("Lesser General Public", 3), _GNU_ONLY.format("Lesser General Public", 3), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": [_GNU.format("Lesser General Public", 2.1), _GNU_ONLY.format("Lesser General Public", 2.1), "GNU Lesser General Public License Version 2.1, February 1999"],
    "AGPL-3.0": [_GNU.format("Affero General Public", 3), _GNU_ONLY.format("Affero General Public", 3), "GNU Affero General Public License Version 3, 19 November 2007"],
    "GFDL": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    "BSD": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.", "governed by a BSD-style license"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["under the Mozilla Public License 2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v. 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["under CC BY 4.0", "under CC-BY 4.0", _CC.format("Attribution")],
    "CC-BY-SA-4.0": ["under CC BY-SA 4.0", _CC.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": ["under CC BY-NC 4.0", _CC.format("Attribution-NonCommercial")],
    "CC-BY-ND-4.0": ["under CC BY-ND 4.0", _CC.format("Attribution-NoDerivatives")],
    "CC-BY-NC-SA-4.0": ["under CC BY-NC-SA 4.0", _CC.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": ["under CC BY-NC-ND 4.0", _CC.format("Attribution-NonCommercial-NoDerivatives")],
}
#: Further identifiers in SPDX lines, and the licences above that they name.
SPDX = {f"{x}{end}": x for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("-only", "-or-later", "+")} | {"BSD-2-Clause": "BSD"}


def notice_templates(spark: SparkSession) -> DataFrame:
    """All built-in templates: ``license, template``, several for most licences."""
    tags = {x: x for x in [*NOTICES, *TEXTS] if " " not in x} | SPDX
    rows = [*NOTICES.items(), *((x, t) for x, texts in TEXTS.items() for t in texts), *((x, f"SPDX-License-Identifier: {tag}") for tag, x in tags.items())]
    return spark.createDataFrame(rows, "license string, template string")


def _words(text: Column) -> Column:
    # Comment signs at line breaks are no words, and an SPDX tag is three, so that its line has shingles.
    plain = F.translate(F.replace(F.lower(text), F.lit("spdx-license-identifier"), F.lit("spdx license identifier")), ".,;:()\"'*#/", "")
    return F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of all runs of ``SHINGLE_WORDS`` words; none for fewer words."""

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])
        )

    # The outer transform binds the words, so that the text is split once and not for every shingle.
    return F.flatten(F.transform(F.array(words), of))


def _signature(shingles: Column) -> Column:
    """A ``(band, value)`` for each of the hash functions: the least hash of the set."""
    return F.array(*[
        F.struct(F.lit(k).alias("band"), F.array_min(F.transform(shingles, _hash(k))).alias("value"))
        for k in range(HASHES)
    ])


def _hash(k: int):
    return lambda shingle: F.xxhash64(shingle, F.lit(k))


def _windows(hits: str, shingles: str, size: int, least: int) -> Column:
    """The windows for templates of ``size`` words that hold ``least`` hits; long ones start at every 16th part of their size."""
    held, step = size - SHINGLE_WORDS + 1, max(1, size // 16)
    # The first hit of such a window has enough others close behind it.
    dense = F.filter(hits, lambda p, k: F.get(F.col(hits), k + (least - 1)) < p + (held + step - 1))
    starts = F.array_distinct(F.flatten(F.transform(dense, lambda p: F.sequence(
        F.floor(F.greatest(p - held + 1, F.lit(0)) / step).cast("int"), F.floor(p / step).cast("int")
    ))))
    return F.transform(starts, lambda at: F.struct(
        F.lit(size).alias("size"), (at * step).alias("first_word"), F.slice(shingles, at * step + 1, held + step - 1).alias("window")
    ))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, license, first_word, containment``: the notices each document holds, at their best place.

    ``templates`` has ``license, template``; those of under three words are not looked for. It is broadcast
    and must be small: over 10,000 rows raise an error. Words are compared in lower case without common punctuation. A NULL text holds nothing.
    Rows that share an id are reported together.
    """
    templates = (notice_templates(docs.sparkSession) if templates is None else templates).select(
        "license", _words(F.col("template")).alias("words")
    ).select("license", F.size("words").alias("size"), F.array_distinct(_shingles(F.col("words"))).alias("wanted")).where(F.size("wanted") > 0)
    known = templates.take(10_001)
    if len(known) > 10_000:
        raise ValueError("more than 10,000 templates")
    any_wanted = list({s for t in known for s in t.wanted})
    # A window with fewer known shingles can't hold the least share of any template of its size.
    least = {}
    for t in known:
        least[t["size"]] = min(least.get(t["size"], t["size"]), math.ceil(MIN_CONTAINMENT * len(t.wanted) - 1e-9))

    shingled = docs.select(F.col(id_col).alias("id"), _shingles(_words(F.col(text_col))).alias("shingles"))
    hits = shingled.select("id", "shingles", F.filter(
        F.transform("shingles", lambda s, i: F.when(s.isin(any_wanted), i)), lambda i: i.isNotNull()
    ).alias("hits")).where(F.size("hits") > 0)
    windows = [_windows("hits", "shingles", size, n) for size, n in sorted(least.items())]
    found = (
        hits.select("id", F.inline(F.flatten(F.array(*windows))))
        .withColumn("bands", _signature(F.col("window"))).select("id", "size", "first_word", "window", F.inline("bands"))
        .join(F.broadcast(templates.select("license", "size", "wanted", F.inline(_signature(F.col("wanted"))))), ["size", "band", "value"])
        .withColumn("containment", F.size(F.array_intersect("window", "wanted")) / F.size("wanted"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
    )
    best = found.groupBy("id", "license").agg(
        F.max(F.struct("containment", (-F.col("first_word")).alias("before"), "size", "wanted")).alias("best")
    )

    def same_place(x: Column, y: Column) -> Column:
        return (y["before"] - x["before"] < y["size"]) & (x["before"] - y["before"] < x["size"])

    def resemble(x: Column, y: Column) -> Column:
        return 2 * F.size(F.array_intersect(x["wanted"], y["wanted"])) >= F.least(F.size(x["wanted"]), F.size(y["wanted"]))

    # Templates that differ in a word, such as a version, match one place: the closest counts.
    in_doc = best.groupBy("id").agg(F.collect_list(F.struct("license", "best.*")).alias("all")).select("id", F.inline(F.filter(
        "all", lambda x: ~F.exists("all", lambda y: (y["containment"] > x["containment"]) & same_place(x, y) & resemble(x, y))
    )))
    return in_doc.select(F.col("id").alias(id_col), "license", (-F.col("before")).alias("first_word"), "containment")
