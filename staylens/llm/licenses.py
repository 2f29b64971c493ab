"""Licence scans: known sentences, then rules on their order.

Sentences of a text are normalised and mapped to identifiers of sentences known from licences.  A
licence is recognised where the identifiers of one of its rules follow each other in the text, in
the rule's order; other text may stand between them.  A text is split in several ways, since a
line's end or a colon may end a sentence or not, and what any of them finds counts.  Only sentences count, so the name of a licence
within running text is no licence.

Defined cases: null and empty texts have no licence; repeated rows give equal results; columns of
the input pass through, except those named like the result columns, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may differ between copies of a sentence (in normalised words), and what it is read as.
VARIANTS = [
    (r"^(?:(?:this|the) (?:\w+ ){1,3}is )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |a )?", "licensed under "),
    (r"^.{1,80}? is free software you can ", "this program is free software you can "),
    (r"^(?:neither the name of .*)?nor the names of (?:its|their|any) contributors ", "nor the names of its contributors "),
    (r"^permission to use copy modify and (?:or )?distribute ", "permission to use copy modify and distribute "),
    (r"^to the extent possible under law .{1,120}? waived ", "to the extent possible under law the author has waived "),
]
_GNU = "this program is free software you can redistribute it and or modify it under the terms of the gnu {}general public license as published by the free software foundation either version {} of the license or at your option any later version"
#: Identifiers of known sentences; they are normalised like the texts.
SENTENCES = {
    "licensed under the mit license": "mit-name",
    "the mit license mit": "mit-name",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the isc license": "isc-name",
    "licensed under the apache license version 2 0": "apache-name",
    "licensed under the apache license version 2 0 the license": "apache-name",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-name",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "licensed under the gnu general public license version 3": "gpl3-name",
    "gnu general public license version 3 29 june 2007": "gpl3-name",
    "licensed under the gnu general public license version 2": "gpl2-name",
    "gnu general public license version 2 june 1991": "gpl2-name",
    "licensed under the gnu lesser general public license version 3": "lgpl3-name",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-name",
    "licensed under the gnu lesser general public license version 2 1": "lgpl21-name",
    "gnu lesser general public license version 2 1 february 1999": "lgpl21-name",
    "licensed under the gnu affero general public license version 3": "agpl3-name",
    "gnu affero general public license version 3 19 november 2007": "agpl3-name",
    _GNU.format("", "3"): "gpl3-grant",
    _GNU.format("", "2"): "gpl2-grant",
    _GNU.format("lesser ", "3"): "lgpl3-grant",
    _GNU.format("lesser ", "2 1"): "lgpl21-grant",
    _GNU.format("affero ", "3"): "agpl3-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-name",  # a sentence ends at "v. "
    "licensed under the mozilla public license version 2 0": "mpl2-name",
    "mozilla public license version 2 0": "mpl2-name",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-name",
    "creative commons legal code cc0 1 0 universal": "cc0-name",
    "cc0 1 0 universal": "cc0-name",
    "licensed under cc0 1 0": "cc0-name",
    "licensed under cc by 4 0": "cc-by-name",
    "licensed under cc by nc 4 0": "cc-by-nc-name",
    "licensed under cc by sa 4 0": "cc-by-sa-name",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-name",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-name",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-name",
    "licensed under a creative commons attribution share alike 4 0 international license": "cc-by-sa-name",
}
#: Rules in the form (licence, identifiers in their order); one after ``!`` must not come next.
RULES = [
    ("MIT", ["mit-name"]), ("MIT", ["mit-grant", "mit-notice"]), ("ISC", ["isc-name"]), ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-name"]), ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("GPL-3.0", ["gpl3-name"]), ("GPL-3.0", ["gpl3-grant"]), ("GPL-2.0", ["gpl2-name"]), ("GPL-2.0", ["gpl2-grant"]),
    ("LGPL-3.0", ["lgpl3-name"]), ("LGPL-3.0", ["lgpl3-grant"]), ("LGPL-2.1", ["lgpl21-name"]), ("LGPL-2.1", ["lgpl21-grant"]),
    ("AGPL-3.0", ["agpl3-name"]), ("AGPL-3.0", ["agpl3-grant"]), ("MPL-2.0", ["mpl2-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-names"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC0-1.0", ["cc0-name"]), ("CC-BY-4.0", ["cc-by-name"]), ("CC-BY-NC-4.0", ["cc-by-nc-name"]), ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
]
#: Each known sentence has one of these words, so other texts need no splitting.
CUES = "(?i)licen[cs]e|permi|redistribut|waived|cc0"
#: A line that names a copyright holder; it belongs to no sentence around it.
HOLDER = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\s+(?:\(c\)|©|\d)|\(c\)|©)[^\n]*$"
_PARAGRAPH = r"\n[^\p{L}\p{N}\n]*\n"
#: Ends of sentences: lines may be sentences or wrapped, and a colon or semicolon may end one or not.
ENDS = [r"\n+|(?<=[.!?:;])\s+", _PARAGRAPH + r"|(?<=[.!?:;])\s+", _PARAGRAPH + r"|(?<=[.!?])\s+"]
RESULTS = ["licenses", "license_sentences"]


def _normalised(text: Column) -> Column:
    """Lower case, other characters as single blanks, variants of a sentence as one."""
    words = F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " "))
    for pattern, same in VARIANTS:
        words = F.regexp_replace(words, pattern, same)
    return words


def _known(text: Column, ends: str, known: Column) -> Column:
    """Known sentences of a text split at ``ends``, with the number of letters and digits before."""
    def step(acc: Column, part: Column) -> Column:
        name = F.element_at(known, _normalised(part))
        found = F.when(name.isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(F.struct(acc["at"].alias("at"), name.alias("id")))))
        return F.struct((acc["at"] + F.length(F.regexp_replace(part, "[^\\p{L}\\p{N}]+", ""))).alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,id:string>>").alias("found"))
    return F.aggregate(F.split(text, ends, -1), start, step)["found"]


def _follows(rule: list[str]) -> str:
    """Pattern of a rule in identifiers that each stand between commas."""
    return ".*".join(f",{i}," for i in rule if i[0] != "!") + "".join(f"(?!,{i[1:]},)" for i in rule if i[0] == "!")


def scan_licenses(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``docs`` with ``licenses`` (recognised licences, sorted) and ``license_sentences`` (the
    identifiers found, in the order of the text)."""
    names = sentences or SENTENCES
    normalised = docs.sparkSession.range(1).select(F.array(*[_normalised(F.lit(s)) for s in names])).first()[0]
    known = F.create_map(*[F.lit(x) for pair in dict(zip(normalised, names.values())).items() for x in pair])
    text = F.regexp_replace("text", HOLDER, "\n\n$0\n\n")
    found = F.array_distinct(F.array_sort(F.concat(*[_known(text, ends, known) for ends in ENDS])))
    ids = F.transform(found, lambda f: f["id"])
    none = F.array().cast("array<string>")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in RESULTS]).alias("doc"), F.when(F.coalesce(F.col("text").rlike(CUES), F.lit(False)), ids).otherwise(none).alias("license_sentences"))
    order = F.concat(F.lit(","), F.array_join("license_sentences", ",,"), F.lit(","))
    matched = [F.when(order.rlike(_follows(rule)), F.lit(name)) for name, rule in (rules or RULES)]
    licenses = F.array_sort(F.array_distinct(F.array_compact(F.array(*matched))))
    return rows.select("doc.*", F.when(F.size("license_sentences") > 0, licenses).otherwise(none).alias("licenses"), "license_sentences")
