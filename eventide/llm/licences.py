"""Recognises licences from their sentences.

Sentences are normalised and mapped to the identifiers of known licence
sentences.  The identifiers of a text, in order, are then matched against rules:
a licence holds where its sentences follow each other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of common public licences and notices, by identifier.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
                    "this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-https": "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 'software and associated documentation files (the "Software"), to deal in the Software '
                 "without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                 "to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies "
                  "or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are "
                 "permitted provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used "
                   "to endorse or promote products derived from this software without specific prior "
                   "written permission.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms "
                 "of the GNU General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "spdx-mit": "SPDX-License-Identifier: MIT",
    "spdx-apache": "SPDX-License-Identifier: Apache-2.0",
    "spdx-gpl3": "SPDX-License-Identifier: GPL-3.0-only",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms "
                  "of the GNU General Public License as published by the Free Software Foundation; either "
                  "version 2 of the License, or (at your option) any later version.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms "
                 "of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl2-short": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms "
                    "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                    "either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms "
                   "of the GNU Lesser General Public License as published by the Free Software Foundation, "
                   "either version 3 of the License, or (at your option) any later version.",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms "
                   "of the GNU Affero General Public License as published by the Free Software Foundation, "
                   "either version 3 of the License, or (at your option) any later version.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted, provided that the above copyright notice and this permission "
                 "notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or "
                     "without fee is hereby granted, provided that the above copyright notice and this "
                     "permission notice appear in all copies.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related "
                      "and neighboring rights to this software to the public domain worldwide.",
    "cc0-short": "Licensed under CC0 1.0.",
}
# Licences that are also known by their identifier line alone.
IDENTIFIED = ["BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-only",
              "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later",
              "MPL-2.0", "ISC", "CC0-1.0"]
SENTENCES |= {f"spdx-{name.lower()}": f"SPDX-License-Identifier: {name}" for name in IDENTIFIED}

# Ordered rules: a licence and the sentences that state it, longest first.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("Apache-2.0", ["apache-grant", "apache-copy-https"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["spdx-apache"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["spdx-mit"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-3.0-only", ["spdx-gpl3"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("GPL-2.0-or-later", ["gpl2-grant"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-2.0-only", ["gpl2-short"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("CC0-1.0", ["cc0-short"]),
    *((name, [f"spdx-{name.lower()}"]) for name in IDENTIFIED),
]


def marked(text: Column) -> Column:
    """Lower-case letters and digits; between them blanks, line feeds or form feeds.

    A form feed ends a sentence.  A line feed, at a line's end or after a colon,
    may end one or stand within it.
    """
    lines = F.translate(F.lower(text), "\r\f", "\n\n")
    sentences = F.regexp_replace(lines, r"(?<=[.!?])\s+", "\f")
    return F.regexp_replace(F.regexp_replace(sentences, r":\s", "\n"), r"[^\p{L}\p{N}\n\f]+", " ")


# The endorsement sentence names an organisation; the known one says "the copyright holder".
ENDORSER = (r"(\bneither[ \n]+the[ \n]+names?[ \n]+of)[ \n]+(?:[^ \n\f]+[ \n]+){1,20}?"
            r"(nor[ \n]+the[ \n]+names[ \n]+of[ \n]+its\b)")


def known_sentences(text: Column, known: dict[str, str]) -> Column:
    """Identifiers of the ``known`` sentences (by their ``marked`` text) in ``text``, in order."""
    gap = lambda found: r"[ \n\f]+" if "\f" in found[0] else r"[ \n]+"
    longest = sorted((k.strip() for k in known if k.strip()), key=len, reverse=True)
    any_known = "|".join(re.sub(r"[ \n\f]+", gap, k) for k in longest)
    plain = F.regexp_replace(marked(text), ENDORSER, "$1 the copyright holder $2")
    found = F.regexp_extract_all(plain, F.lit(rf"(?:^|[\n\f]) ?({any_known})(?= ?(?:[\n\f]|\z))"), F.lit(1))
    names = F.create_map(*(F.lit(x) for k, name in known.items() for x in (" ".join(k.split()), name)))
    return F.transform(found, lambda s: F.element_at(names, F.regexp_replace(s, r"[ \n\f]+", " ")))


def recognise_licences(docs: DataFrame, text: str = "text", sentences: dict[str, str] | None = None,
                       rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``docs`` with ``licence_sentences`` (identifiers in order) and ``licences`` (sorted names).

    Sentences may be wrapped over several lines or stand on a line of their own.
    A rule that is part of a longer matching rule doesn't count.  Null and empty
    texts have no licences.  Columns of those two names are replaced; rows and
    all other columns pass unchanged, without a shuffle.
    """
    session = docs.sparkSession
    sentences, rules = sentences or SENTENCES, rules or RULES
    texts = session.createDataFrame([*sentences.items()], "id string, text string")
    known = {r.text: r.id for r in texts.select("id", marked(F.col("text")).alias("text")).collect()}
    body = F.coalesce(F.col(text), F.lit(""))
    joined = F.concat(F.lit("\n"), F.array_join("licence_sentences", "\n"), F.lit("\n"))
    lines = ["\n" + "\n".join(ids) + "\n" for _, ids in rules]
    matches = []
    for (name, _), line in zip(rules, lines):
        longer = [x for x in lines if line != x and line in x]
        rest = joined
        for x in longer:  # sentences that a longer rule has used
            rest = F.replace(rest, F.lit(x), F.lit("\n\n"))
        matches.append(F.when(F.contains(rest, F.lit(line)), F.lit(name)))
    found = docs.drop("licence_sentences", "licences").withColumn(
        "licence_sentences", known_sentences(body, known))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(F.array(*matches)))))
