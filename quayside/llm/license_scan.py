"""License recognition from sentences.

Sentences are normalised and looked up among known license sentences, each of
which has an identifier. A license is an ordered list of identifiers. Rules are
tried in order, longest texts first, and use up what they match, so a full
license text isn't reported a second time as a shorter notice. A sentence that
isn't known as a whole gets the identifiers of the licenses it names as its terms
("Foo is released under the MIT license") or in a tag ("License: MIT").
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import bound

# Known sentences: identifier and wording. Case, punctuation and line breaks don't matter.
SENTENCES = (
    ("ApacheNotice", "Licensed under the Apache License, Version 2.0"),
    ("ApacheNotice", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("ApacheComply", "you may not use this file except in compliance with the License"),
    ("ApacheCopy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MitNotice", "Released under the MIT License"),
    ("MitNotice", "Licensed under the MIT License"),
    ("MitNotice", "This project is licensed under the MIT License"),
    (
        "MitGrant",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    (
        "MitNoticeKept",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software",
    ),
    ("BsdNotice", "Released under the BSD License"),
    ("BsdNotice", "Licensed under the BSD License"),
    (
        "BsdGrant",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "BsdSource",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer",
    ),
    (
        "BsdBinary",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    (
        "BsdNames",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    ("Gpl3Notice", "This work is licensed under the GNU General Public License, version 3"),
    ("Gpl3Notice", "Licensed under the GNU General Public License, version 3"),
    ("Gpl2Notice", "Licensed under the GNU General Public License, version 2"),
    (
        "GplGrant",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version",
    ),
    (
        "Gpl2Grant",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version",
    ),
    (
        "LgplGrant",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version",
    ),
    (
        "AgplGrant",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version",
    ),
    (
        "IscGrant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("UnlicenseGrant", "This is free and unencumbered software released into the public domain"),
    ("Mpl2Notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CcByNotice", "Licensed under CC BY 4.0"),
    ("CcByNotice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CcBySaNotice", "Licensed under CC BY-SA 4.0"),
    ("CcBySaNotice", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CcByNcNotice", "Licensed under CC BY-NC 4.0"),
    ("CcByNcNotice", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    # Titles of full license texts.
    ("ApacheNotice", "Apache License Version 2.0, January 2004"),
    ("Gpl3Notice", "GNU General Public License Version 3, 29 June 2007"),
    ("Gpl2Notice", "GNU General Public License Version 2, June 1991"),
    ("LgplNotice", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LgplNotice", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AgplNotice", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Mpl2Notice", "Mozilla Public License Version 2.0"),
    ("Cc0Notice", "CC0 1.0 Universal"),
    ("PublicDomain", "This work has been released into the public domain"),
    ("AllRights", "All rights reserved"),
)

# Licenses named inside another sentence: identifier, name after "under", and SPDX short name, as patterns of plain words.
NAMES = (
    ("ApacheNotice", r"apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?|apache 2(?: 0)? licen[sc]e", r"apache 2 0"),
    ("MitNotice", r"mit licen[sc]e", r"mit"),
    ("Bsd3Notice", r"(?:bsd 3 clause|3 clause bsd) licen[sc]e", r"bsd 3 clause"),
    ("Bsd2Notice", r"(?:bsd 2 clause|2 clause bsd) licen[sc]e", r"bsd 2 clause"),
    ("BsdNotice", r"(?<!clause )bsd licen[sc]e", r"bsd(?! [23] clause)"),
    ("IscNotice", r"isc licen[sc]e", r"isc"),
    ("Gpl3Notice", r"(?:gnu general public licen[sc]e|gnu gpl|gpl) ?(?:version |v)?3", r"gpl 3 0"),
    ("Gpl2Notice", r"(?:gnu general public licen[sc]e|gnu gpl|gpl) ?(?:version |v)?2", r"gpl 2 0"),
    ("LgplNotice", r"gnu lesser general public licen[sc]e|(?:gnu )?lgpl(?:v[23])?", r"lgpl [23] [01]"),
    ("AgplNotice", r"gnu affero general public licen[sc]e|(?:gnu )?agpl(?:v3)?", r"agpl 3 0"),
    ("Mpl2Notice", r"mozilla public licen[sc]e (?:version |v ?)?2 0", r"mpl 2 0"),
    ("CcByNotice", r"cc by 4 0|creative commons attribution 4 0", r"cc by 4 0"),
    ("CcBySaNotice", r"cc by sa 4 0|creative commons attribution sharealike 4 0", r"cc by sa 4 0"),
    ("CcByNcNotice", r"cc by nc 4 0|creative commons attribution noncommercial 4 0", r"cc by nc 4 0"),
    ("Cc0Notice", r"cc0(?: 1 0)?", r"cc0 1 0"),
)

# Licenses in the order they are tried, with the sentences that make them up.
RULES = (
    ("Apache-2.0", ("ApacheNotice", "ApacheComply", "ApacheCopy")),
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdNames")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary")),
    ("MIT", ("MitGrant", "MitNoticeKept")),
    ("GPL-3.0-or-later", ("GplGrant",)),
    ("GPL-2.0-or-later", ("Gpl2Grant",)),
    ("LGPL-2.1-or-later", ("LgplGrant",)),
    ("AGPL-3.0-or-later", ("AgplGrant",)),
    ("ISC", ("IscGrant",)),
    ("Unlicense", ("UnlicenseGrant",)),
    ("Apache-2.0", ("ApacheNotice",)),
    ("MIT", ("MitNotice",)),
    ("BSD-3-Clause", ("Bsd3Notice",)),
    ("BSD-2-Clause", ("Bsd2Notice",)),
    ("BSD", ("BsdNotice",)),
    ("ISC", ("IscNotice",)),
    ("LGPL", ("LgplNotice",)),
    ("AGPL-3.0", ("AgplNotice",)),
    ("CC0-1.0", ("Cc0Notice",)),
    ("GPL-3.0", ("Gpl3Notice",)),
    ("GPL-2.0", ("Gpl2Notice",)),
    ("MPL-2.0", ("Mpl2Notice",)),
    ("CC-BY-4.0", ("CcByNotice",)),
    ("CC-BY-SA-4.0", ("CcBySaNotice",)),
    ("CC-BY-NC-4.0", ("CcByNcNotice",)),
    ("public-domain", ("PublicDomain",)),
    ("all-rights-reserved", ("AllRights",)),
)

# Only texts with one of these can hold a license sentence.
_SIGNAL = r"(?i)licen[sc]e|copyright|rights\s+reserved|public\s+domain|redistribut|permission|free\s+software|gpl|\bcc0\b|\bcc[\s-]by\b"
# A short name stays with the tag before it.
_SENTENCE_END = r"(?<=[.!?;:])(?<!(?i:licen[sc]e|identifier):)[\x20\x09]+|\n"
_UNDER = r"^(?!.*\bnot\b.*\bunder\b).*\bunder\b.*"
_TAG = r"(?:.*\bspdx licen[sc]e identifier (?:.* )?|licen[sc]e (?:[a-z]+(?: \d+)* (?:or|and) )*)"


def _plain(sentence: str) -> str:
    return " ".join(re.sub(r"[^a-z0-9]+", " ", sentence.lower()).split())


def _plain_column(piece: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(piece), r"[^\p{L}\p{N}]+", " "))


def _named(piece: Column) -> Column:
    """Identifiers of the licenses that a sentence names as its terms or in a tag."""
    names = [F.when(piece.rlike(rf"{_UNDER}\b(?:{name})\b|^{_TAG}(?:{short})\b"), F.lit(i)) for i, name, short in NAMES]
    return F.when(piece.rlike(rf"{_UNDER}|^{_TAG}"), F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))


def _sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order, and how many signals none of them explains."""
    known = {_plain(s): i for i, s in SENTENCES}
    table = F.create_map(*[F.lit(v) for pair in known.items() for v in pair])
    sentences = F.array(*map(F.lit, known))
    # A piece has a word at least, so no sentence is wrapped over more pieces than it has words.
    most = max(len(s.split()) for s in known)

    def begins(run: Column) -> Column:
        return F.exists(sentences, lambda s: F.startswith(s, run))

    def found(pieces: Column) -> Column:
        # A sentence may be wrapped: join pieces while a known sentence begins with them, and keep the longest match.
        def at(piece: Column, i: Column) -> Column:
            def joined(state: Column, more: Column) -> Column:
                return bound(
                    F.concat_ws(" ", state["run"], more),
                    lambda run: F.struct(
                        F.when(begins(run), run).alias("run"),
                        (state["tried"] + 1).alias("tried"),
                        F.coalesce(table[run], state["id"]).alias("id"),
                        F.when(table[run].isNotNull(), state["tried"] + 1).otherwise(state["n"]).alias("n"),
                    ),
                )

            start = F.struct(piece.alias("run"), F.lit(1).alias("tried"), table[piece].alias("id"), F.lit(1).alias("n"))
            longest = F.aggregate(
                F.slice(pieces, i + 2, most - 1),
                start,
                lambda state, more: F.when(state["run"].isNotNull(), joined(state, more)).otherwise(state),
                lambda state: F.when(state["id"].isNotNull(), F.struct(i.alias("first"), state["n"].alias("n"), state["id"].alias("id"))),
            )
            return F.when(begins(piece), longest)

        return F.filter(F.transform(pieces, at), lambda r: r.isNotNull())

    def with_named(pieces: Column, hits: Column) -> Column:
        # Sentences that aren't known as a whole may still name licenses.
        def named(piece: Column, i: Column) -> Column:
            known_whole = F.exists(hits, lambda h: (i >= h["first"]) & (i < h["first"] + h["n"]))
            ids = F.when(~known_whole, _named(piece)).otherwise(F.array().cast("array<string>"))
            return F.transform(ids, lambda name: F.struct(i.alias("first"), F.lit(1).alias("n"), name.alias("id")))

        return F.array_sort(F.concat(hits, F.flatten(F.transform(pieces, named))))

    def summary(pieces: Column) -> Column:
        def counted(hits: Column) -> Column:
            unknown = F.filter(
                pieces,
                lambda p, i: p.rlike(r"\blicen[sc]e[ds]?\b|rights reserved")
                & ~F.exists(hits, lambda h: (i >= h["first"]) & (i < h["first"] + h["n"])),
            )
            return F.struct(F.transform(hits, lambda h: h["id"]).alias("ids"), F.size(unknown).alias("unknown"))

        return bound(bound(found(pieces), lambda hits: with_named(pieces, hits)), counted)

    pieces = F.transform(F.split(text, _SENTENCE_END), _plain_column)
    return bound(F.filter(pieces, lambda p: p != ""), summary)


def _matched_licenses(ids: Column) -> Column:
    """Licenses whose identifier sequences occur in ``ids``, each rule using up its matches."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(seq)} ").alias("ids")) for name, seq in RULES])
    start = F.struct(
        F.array_join(F.transform(ids, lambda i: F.concat(F.lit(" "), i, F.lit(" "))), "").alias("left"),
        F.array().cast("array<string>").alias("names"),
    )
    return F.aggregate(
        rules,
        start,
        lambda state, rule: F.when(
            F.contains(state["left"], rule["ids"]),
            F.struct(
                F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
                F.array_union(state["names"], F.array(rule["name"])).alias("names"),
            ),
        ).otherwise(state),
        lambda state: state["names"],
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentence_ids, n_unknown`` for every document.

    ``licenses`` are sorted names without repeats; ``sentence_ids`` the known
    sentences in text order; ``n_unknown`` counts pieces that speak of a
    license but belong to no known sentence. Null, empty and license-free
    texts get empty lists and 0. Repeated rows are scanned alike; extra columns
    are ignored.
    """
    text = F.col("text")
    none = F.struct(F.array().cast("array<string>").alias("ids"), F.lit(0).alias("unknown"))
    return (
        docs.select("doc_id", F.when(text.rlike(_SIGNAL), _sentence_ids(text)).otherwise(none).alias("scan"))
        .select(
            "doc_id",
            F.array_sort(bound(F.col("scan.ids"), _matched_licenses)).alias("licenses"),
            F.col("scan.ids").alias("sentence_ids"),
            F.col("scan.unknown").alias("n_unknown"),
        )
    )
