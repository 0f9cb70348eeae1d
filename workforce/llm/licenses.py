"""Licences of files in a source tree: by text similarity, else inherited from the nearest directory.

Every line and paragraph of a file is compared with the notices below by the cosine of sparse TF-IDF
vectors. A licence file found this way covers its directory and everything under it, up to the next
directory that has a licence file of its own. One that matches no notice covers it as an unknown licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met:")


MIT = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
       'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
       'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
       'to permit persons to whom the Software is furnished to do so, subject to the following conditions:')


def gnu(name: str, version: str) -> list[str]:
    """The notices of a GNU licence."""
    return [f"This work is licensed under the GNU {name} Public License, version {version}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version."]


# Notices that projects put into file headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004"],
    "AGPL-3.0": [*gnu("Affero General", "3"), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "BSD-2-Clause": [BSD, BSD.split(" provided")[0], "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", BSD,
                     BSD.split(" provided")[0], "Licensed under the BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003",
                "Distributed under the Boost Software License, Version 1.0"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"],
    "GPL-2.0": [*gnu("General", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the ISC License"],
    "LGPL-2.1": [*gnu("Lesser General", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [*gnu("Lesser General", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "GPL-3.0": [*gnu("General", "3"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", MIT],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
# A text matches a notice only if it has those of these words that the notice has: names and versions.
NAMES = frozenset("apache gnu bsd boost isc mit eclipse mozilla cc cc0 creative 1 2 3 4".split())
# Words that make another licence of the one they are added to; the notice must have them too.
ADDITIONS = frozenset("affero lesser library nc nd sa noncommercial noderivatives noderivs sharealike".split())
# The line that names a file's licence by its identifier.
SPDX_LINE = re.compile(r"SPDX-License-Identifier:\s*([\w.+-]+)[^\S\n]*(?:\*/|-->)?[^\S\n]*$", re.MULTILINE)
# The clause that BSD-3-Clause has and BSD-2-Clause, which opens alike, has not.
ENDORSEMENT = re.compile(r"endorse\s+or\s+promote|neither\s+the\s+names?\s+of", re.IGNORECASE)
UNKNOWN = "unknown"
THRESHOLD = 0.7
TERM = re.compile(r"\w+")
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
# Names that belong to the licence of a directory whatever is in the file; program code is not among them.
SURE_LICENSE_FILE = (r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-](?![^/]*\.?\b(py|pyi|js|jsx|ts|tsx|java|go|rs|c|h|cc|cpp|hpp|"
                     r"cs|rb|php|sh|json|ya?ml|xml|css|swift|kt|scala|sql|toml|lua|pl|r|vue|svg|png)$)[^/]*)?$")


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


VOCABULARY = frozenset(t for notices in NOTICES.values() for n in notices for t in terms(n))


class Matcher:
    """Scores texts against the notices. Terms that no notice has weigh as much as one seen in no file."""

    def __init__(self, files: int, seen: dict[str, int]):
        self.rare = math.log(files + 1) + 1
        self.weight = {t: self.rare - math.log(seen.get(t, 0) + 1) for t in VOCABULARY}
        self.notices = []
        for name, notices in sorted(NOTICES.items()):
            for notice in notices:
                vector = {t: n * self.weight[t] for t, n in Counter(terms(notice)).items()}
                size = math.sqrt(sum(w * w for w in vector.values()))
                self.notices.append((name, {t: w / size for t, w in vector.items()}, NAMES.intersection(vector)))

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence of the best-matching line or paragraph, ties by name, and its cosine.

        A line that states a single identifier goes first and scores 1.
        """
        stated = SPDX_LINE.search(text or "")
        if stated:
            return re.sub(r"-(only|or-later)$|\+$", "", stated[1]), 1.0
        found, top = None, 0.0
        for part in re.split(r"\n\s*\n", text or ""):
            lines = part.split("\n")
            for unit in [*lines, part] if len(lines) > 1 else lines:
                count = Counter(terms(unit))
                known = {t: n * self.weight[t] for t, n in count.items() if t in VOCABULARY}
                strange = sum(n * n for t, n in count.items() if t not in VOCABULARY) * self.rare ** 2
                own = sum(w * w for w in known.values())
                # No cosine exceeds the share of known terms in the vector's length.
                if own and own / (own + strange) > top * top and own >= THRESHOLD ** 2 * (own + strange):
                    added = ADDITIONS.intersection(count)
                    for name, notice, names in self.notices:
                        if not (names <= count.keys() and added <= notice.keys()):
                            continue
                        score = sum(w * notice.get(t, 0.0) for t, w in known.items()) / math.sqrt(own + strange)
                        if score > top + 1e-12:
                            found, top = name, score
        if top < THRESHOLD:
            return None, 0.0
        if found == "BSD-2-Clause" and ENDORSEMENT.search(text):
            found = "BSD-3-Clause"
        return found, min(top, 1.0)


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many files of a batch each notice term occurs; the empty term counts the files."""
    for batch in batches:
        seen = Counter({"": len(batch)})
        for text in batch["text"]:
            seen.update(VOCABULARY.intersection(terms(text or "")))
        yield pd.DataFrame(list(seen.items()), columns=["term", "files"])


def license_scan(files: DataFrame) -> DataFrame:
    """Add ``license``, ``score`` and ``licensed_by`` to files (path, text).

    A file's own match counts first, and ``licensed_by`` is then its own path. Otherwise the file takes the
    licence of the nearest directory above it with a recognised licence file, and ``licensed_by`` is that
    directory ("" is the root). Files without either, and those with a null path and no match, get nulls.
    A directory with several licence files takes the best match, ties by name. Null texts match nothing. A licence
    file that matches nothing has the licence ``unknown`` with score 0, and so has what it covers.
    """
    scratch = Scratch(files.sparkSession, "licenses")
    seen = dict(files.select("text").mapInPandas(count_terms, "term string, files bigint")
                .groupBy("term").agg(F.sum("files")).collect())
    matcher = Matcher(seen.pop("", 0), seen)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [matcher.best(t) for t in batch["text"]]
            yield batch.drop(columns="text").assign(own=[f[0] for f in found], own_score=[f[1] for f in found])

    rest = files.drop("license", "score", "licensed_by", "own", "own_score", "directory")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema if f.name != "text")
    directory = F.regexp_replace(F.regexp_replace("path", "[^/]*$", ""), "/$", "")
    scanned = scratch.store(rest.mapInPandas(match, f"{schema}, own string, own_score double")
                            .withColumn("own", F.coalesce("own", F.when(F.col("path").rlike(SURE_LICENSE_FILE), UNKNOWN)))
                            .withColumn("directory", directory))
    covering = scanned.where(F.col("path").rlike(LICENSE_FILE) & F.col("own").isNotNull()).groupBy("directory").agg(
        F.min(F.struct(-F.col("own_score"), "own")).alias("best"))
    covering = covering.select(F.col("directory").alias("above"), F.col("best.own").alias("inherited"),
                               (-F.col("best.col1")).alias("inherited_score"))
    # Directories, not files, are joined with the directories above them.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (scanned.select("directory").distinct().where("directory is not null")
                 .select("directory", F.explode(F.array_distinct(above)).alias("above")).join(covering, "above")
                 .groupBy("directory").agg(F.max_by(F.struct("above", "inherited", "inherited_score"),
                                                    F.length("above")).alias("from")))
    own = F.col("own").isNotNull()
    return scanned.join(inherited, "directory", "left").select(
        *(c for c in rest.columns if c != "text"),
        F.coalesce("own", "from.inherited").alias("license"),
        F.when(own, F.col("own_score")).otherwise(F.col("from.inherited_score")).alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("from.above")).alias("licensed_by"))
