"""Finds licence statements in texts, with their places.

Texts are reduced to lower-case words. Exact phrases are listed wherever their words stand
together. Beyond these, some hundreds of signature rules run as regular expressions over the words:
for each licence its names in several kinds of statement, and sentences of its text and headers. A
rule runs only if the text holds its keyword, a piece of text that all its matches share. Where
detections overlap, one that lies inside another of at least its priority is dropped, so that "GNU
Lesser General Public License" is not also reported as the General Public License.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import read_table

#: Phrases whose every place is reported.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Per label: short identifier and full names as they read in lower-case words.
LICENSES = {
    "afl-3": ("afl 3 0", "academic free license( version)?( v)? 3( 0)?"),
    "agpl-3": ("agpl 3 0( only| or later)?", "(gnu )?affero general public license( version 3| v3)?( 0)?"),
    "apache-1": ("apache 1 [01]", "apache( software)? license( version)? 1 [01]"),
    "apache-2": ("apache 2 0", "apache( software)? license( version)? 2( 0)?"),
    "artistic-1": ("artistic 1 0", "artistic license( version)? 1( 0)?"),
    "artistic-2": ("artistic 2 0", "artistic license( version)? 2( 0)?"),
    "beerware": ("beerware", "beer ?ware license"),
    "bsd-2": ("bsd 2 clause", "simplified (bsd )?license", "(2|two) clause (bsd )?license", "freebsd (bsd )?license", "bsd 2 clause( license)?"),
    "bsd-3": ("bsd 3 clause", "(new|modified|revised|3 clause|three clause) bsd license", "bsd 3 clause( license)?"),
    "bsd-4": ("bsd 4 clause", "(original|old|4 clause|four clause) bsd license", "bsd 4 clause( license)?"),
    "bsl-1": ("bsl 1 0", "boost software license( version)?( 1 0)?"),
    "busl-1": ("busl 1 1", "business source license( version)?( 1 1)?"),
    "cc-by": ("cc by [1-4] [05]", "cc by( [1-4] [05])?", "creative commons attribution( [1-4] [05])?( international)?( public)? license"),
    "cc-by-nc": ("cc by nc [1-4] [05]", "cc by nc( [1-4] [05])?", "creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( public)?( license)?"),
    "cc-by-nc-nd": ("cc by nc nd [1-4] [05]", "cc by nc nd( [1-4] [05])?", "creative commons attribution non ?commercial no ?deriv[a-z]*( [1-4] [05])?( international| unported)?( public)?( license)?"),
    "cc-by-nc-sa": ("cc by nc sa [1-4] [05]", "cc by nc sa( [1-4] [05])?", "creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?( public)?( license)?"),
    "cc-by-nd": ("cc by nd [1-4] [05]", "cc by nd( [1-4] [05])?", "creative commons attribution no ?deriv[a-z]*( [1-4] [05])?( international| unported)?( public)?( license)?"),
    "cc-by-sa": ("cc by sa [1-4] [05]", "cc by sa( [1-4] [05])?", "creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( public)?( license)?"),
    "cc0-1": ("cc0 1 0", "cc0( 1 0)?( universal)?( public domain dedication| license)"),
    "cddl-1": ("cddl 1 [01]", "common development and distribution license( version)?( 1 [01])?"),
    "cecill-2": ("cecill 2 [01]", "cecill( free software)? license( agreement)?"),
    "cpl-1": ("cpl 1 0", "common public license( version)?( 1 0)?"),
    "ecl-2": ("ecl 2 0", "educational community license( version)?( 2 0)?"),
    "epl-1": ("epl 1 0", "eclipse public license( version| v)? 1( 0)?"),
    "epl-2": ("epl 2 0", "eclipse public license( version| v)? 2( 0)?"),
    "eupl-1": ("eupl 1 [12]", "european union public licen[cs]e( version| v)?( 1 [12])?"),
    "fdl-1": ("gfdl 1 [123]( only| or later)?", "(gnu )?free documentation license( version 1 [123])?"),
    "gpl-2": ("gpl 2 0( only| or later)?", "(gnu )?general public license( version| v)? ?2( 0)?"),
    "gpl-3": ("gpl 3 0( only| or later)?", "(gnu )?general public license( version| v)? ?3( 0)?"),
    "gpl": ("gpl", "gnu general public license"),
    "isc": ("isc", "isc license"),
    "lgpl-2": ("lgpl 2 [01]( only| or later)?", "(gnu )?(lesser|library) general public license( version| v)? ?2( [01])?"),
    "lgpl-3": ("lgpl 3 0( only| or later)?", "(gnu )?lesser general public license( version| v)? ?3( 0)?"),
    "lppl-1": ("lppl 1 3[ac]", "latex project public license( version)?( 1 3c?)?"),
    "mit": ("mit", "mit( expat)? license", "expat license"),
    "mpl-1": ("mpl 1 [01]", "mozilla public license( version| v)? 1( [01])?"),
    "mpl-2": ("mpl 2 0", "mozilla public license( version| v)? 2( 0)?"),
    "ms-pl": ("ms pl", "microsoft public license"),
    "ms-rl": ("ms rl", "microsoft reciprocal license"),
    "ncsa": ("ncsa", "university of illinois( ncsa)? open source license"),
    "odbl-1": ("odbl 1 0", "open database license( version| v)?( 1 0)?"),
    "ofl-1": ("ofl 1 [01]", "(sil )?open font license( version)?( 1 [01])?"),
    "osl-3": ("osl 3 0", "open software license( version| v)? 3( 0)?"),
    "postgresql": ("postgresql", "postgresql licen[cs]e"),
    "psf-2": ("psf 2 0", "python software foundation license( version 2)?"),
    "unlicense": ("unlicense", "the unlicense", "unlicense license"),
    "upl-1": ("upl 1 0", "universal permissive license( version| v)?( 1 0)?"),
    "w3c": ("w3c", "w3c software( notice and)? license"),
    "wtfpl": ("wtfpl", "do what the f[a-z]* you want to public license"),
    "zlib": ("zlib", "zlib( libpng)? license"),
}

#: Per label: sentences from the licence's own text, or from the header it asks for in files. "bsd"
#: and "epl" stand for sentences that several versions share.
SENTENCES = {
    "afl-3": [
        "this academic free license the license applies to any original work of authorship",
    ],
    "agpl-3": [
        "(terms of the )?gnu affero general public license as published by the free software foundation( either)? version 3( of the license)?( or any later version| or at your option any later version)?",
        "the gnu affero general public license is a free copyleft license for software and other kinds of works",
        "your modified version must prominently offer all users interacting with it remotely through a computer network",
    ],
    "apache-1": [
        "this product includes software developed by the apache (software foundation|group)",
    ],
    "apache-2": [
        "you may obtain a copy of the license at( http| https)? www apache org licenses license 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (copyright|patent)",
        "any contribution intentionally submitted for inclusion in the work by you to the licensor shall be under the terms and conditions of this license",
    ],
    "artistic-1": [
        "the copyright holder maintains some semblance of artistic control over the development of the package",
    ],
    "artistic-2": [
        "this license establishes the terms under which a given free software package may be copied",
    ],
    "beerware": [
        "as long as you retain this notice you can do whatever you want with this stuff",
        "you think this stuff is worth it you can buy me a beer in return",
    ],
    "bsd": [
        "redistribution and use in source and binary forms( with or without modification are permitted)?",
        "redistributions of source code must retain the above copyright notice( this list of conditions and the following disclaimer)?",
        "redistributions in binary form must reproduce the above copyright notice( this list of conditions and the following disclaimer)?",
    ],
    "bsd-2": [
        "the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted as representing official policies",
    ],
    "bsd-3": [
        "neither the names? of( [^ ]+){1,15} nor the names of (its|their|any) contributors may be used to endorse or promote products",
    ],
    "bsd-4": [
        "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    ],
    "bsl-1": [
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "machine executable object code generated by a source language processor",
    ],
    "busl-1": [
        "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work",
    ],
    "cc0-1": [
        "has waived all copyright and related or neighboring rights to",
        "the person who associated a work with this deed has dedicated the work to the public domain",
    ],
    "cddl-1": [
        "the contents of this file are subject to the terms of the common development and distribution license",
    ],
    "cecill-2": [
        "governed by the cecill license under french law and abiding by the rules of distribution of free software",
    ],
    "cpl-1": [
        "the accompanying program is provided under the terms of this common public license",
    ],
    "epl": [
        "the accompanying program is provided under the terms of this eclipse public license",
    ],
    "epl-1": [
        "this program and the accompanying materials are made available under the terms of the eclipse public license (v1|v 1|version 1|1) 0",
    ],
    "epl-2": [
        "this program and the accompanying materials are made available under the terms of the eclipse public license (v2|v 2|version 2|2) 0",
    ],
    "eupl-1": [
        "this european union public licence the [^ ]*eupl[^ ]* applies to the work",
    ],
    "fdl-1": [
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        "no invariant sections( with)? no front cover texts and( with)? no back cover texts",
        "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom",
    ],
    "gpl": [
        "when we speak of free software we are referring to freedom not price",
    ],
    "gpl-2": [
        "(terms of the )?gnu general public license( version 2)? as published by the free software foundation( either)? version 2( of the license)?( or any later version| or at your option any later version)?",
        "the licenses for most software are designed to take away your freedom to share and change it",
        "you may copy and distribute verbatim copies of the program s source code as you receive it",
    ],
    "gpl-3": [
        "(terms of the )?gnu general public license( version 3)? as published by the free software foundation( either)? version 3( of the license)?( or any later version| or at your option any later version)?",
        "the gnu general public license is a free copyleft license for software and other kinds of works",
        "the licenses for most software and other practical works are designed to take away your freedom to share and change the works",
        "you may convey verbatim copies of the program s source code as you receive it",
    ],
    "isc": [
        "permission to use copy modify (and|and or) distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl-2": [
        "(terms of the )?gnu (lesser|library) general public license as published by the free software foundation( either)? version 2( 1)?( of the license)?( or any later version| or at your option any later version)?",
        "designed to work with the library by being compiled or linked with it is called a",
    ],
    "lgpl-3": [
        "(terms of the )?gnu lesser general public license as published by the free software foundation( either)? version 3( of the license)?( or any later version| or at your option any later version)?",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license",
    ],
    "lppl-1": [
        "this work may be distributed and or modified under the conditions of the latex project public license",
        "this work has the lppl maintenance status",
    ],
    "mit": [
        "permission is hereby granted free of charge( to any person obtaining a copy of this software and associated documentation files)?",
        "to deal in the software without restriction including without limitation the rights",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "mpl-1": [
        "the contents of this file are subject to the (mozilla|netscape) public license version 1 [01]",
    ],
    "mpl-2": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "if a copy of the mpl was not distributed with this file you can obtain one at",
    ],
    "ms-pl": [
        "this license governs use of the accompanying software if you use the software you accept this license",
    ],
    "ms-rl": [
        "reciprocal grants for any file you distribute that contains code from the software",
    ],
    "ncsa": [
        "to deal with the software without restriction including without limitation the rights",
    ],
    "odbl-1": [
        "intended to allow users to freely share modify and use this database while maintaining this same freedom for others",
    ],
    "ofl-1": [
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
        "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects",
        "neither the font software nor any of its individual components in original or modified versions may be sold by itself",
    ],
    "osl-3": [
        "this open software license the license applies to any original work of authorship",
    ],
    "postgresql": [
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
    ],
    "psf-2": [
        "this license agreement is between the python software foundation psf and the individual or organization licensee",
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ],
    "upl-1": [
        "subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software",
    ],
    "w3c": [
        "copying this work you the licensee agree that you have read understood and will comply with the following terms and conditions",
    ],
    "wtfpl": [
        "you just do what the f[a-z]* you want to",
    ],
    "zlib": [
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    ],
}

GRANT = (
    "(licensed|released|distributed|redistributed|published|provided|available|used) under "
    "((the|a) )?(terms (and conditions )?of )?(the )?"
)

#: Per kind of statement: priority, confidence, and where a full name, the identifier or a
#: sentence stands.
STATEMENTS = {
    "tag": (4, 1.0, ["spdx license identifier {short}"]),
    "grant": (3, 0.95, [GRANT + "{name}", GRANT + "{short} license"]),
    "field": (3, 0.9, ["license {short}"]),
    "pointer": (2, 0.8, ["(see|accept|copy of|subject to|governed by|according to|terms of) (the )?{name}"]),
    "name": (1, 0.5, ["{name}"]),
    "text": (3, 0.95, ["{sentence}"]),
}

WORD_BYTES = bytes(
    b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)

RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct({"label": pa.string(), "word": pa.int64()})),
        "detections": pa.list_(
            pa.struct(
                {"label": pa.string(), "statement": pa.string(), "word": pa.int64(), "n_words": pa.int64(), "confidence": pa.float64()}
            )
        ),
    }
)
RESULT_SQL = (
    "struct<n_words: bigint, phrases: array<struct<label: string, word: bigint>>, "
    "detections: array<struct<label: string, statement: string, word: bigint, n_words: bigint, confidence: double>>>"
)


@dataclass(frozen=True)
class Rule:
    label: str
    statement: str
    priority: int
    confidence: float
    keyword: bytes
    pattern: re.Pattern


def keyword_of(form: str) -> str:
    """The longest text that every match of ``form`` holds, where spaces stand around it. The word
    "license" counts little, as it is in most names. Groups in ``form`` must not be nested."""
    fixed = re.sub(r"(\([^()]*\)|\[[^]]*\])([?*+]|\{[\d,]+\})?|.[?*+]", "\n", f" {form} ").split("\n")
    return max(fixed, key=lambda part: len(part.replace("license", "")))


@cache
def signature_rules() -> list[Rule]:
    parts = [("{short}", label, short) for label, (short, *_) in LICENSES.items()]
    parts += [("{name}", label, name) for label, (_, *names) in LICENSES.items() for name in names]
    parts += [("{sentence}", label, sentence) for label, sentences in SENTENCES.items() for sentence in sentences]
    return [
        Rule(label, kind, priority, confidence, keyword_of(part).encode(), re.compile(f"(?<= )(?:{form.replace(place, part)})(?= )".encode()))
        for kind, (priority, confidence, forms) in STATEMENTS.items()
        for form in forms
        for place, label, part in parts
        if place in form
    ]


@cache
def keywords() -> frozenset[bytes]:
    return frozenset(rule.keyword for rule in signature_rules())


def uncovered(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """``found`` without the spans inside another of higher priority, or inside one of the same
    priority that is longer or comes first."""
    kept: list[tuple[int, int, Rule]] = []
    for priority in sorted({rule.priority for _, _, rule in found}, reverse=True):
        level = [(s, e, False, rule) for s, e, rule in kept] + [(s, e, True, r) for s, e, r in found if r.priority == priority]
        reach = -1
        for start, end, new, rule in sorted(level, key=lambda x: (x[0], -x[1], x[2])):
            if new and end > reach:
                kept.append((start, end, rule))
            reach = max(reach, end)
    return sorted(kept, key=lambda x: x[:2])


def scan_text(text: str | None) -> dict:
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    result = {"n_words": len(words), "phrases": [], "detections": []}
    line = b" " + b" ".join(words) + b" "

    def places(spans):
        """Adds the number of the first word to spans sorted by start."""
        at = word = 0
        for start, *rest in spans:
            word += line.count(b" ", at, start)
            at = start
            yield word, start, *rest

    phrases = [
        (m.start() + 1, label)
        for phrase, label in PHRASES.items()
        if phrase.encode() in line
        for m in re.finditer(b"(?= " + phrase.encode() + b" )", line)
    ]
    result["phrases"] = [{"label": label, "word": word - 1} for word, _, label in places(sorted(phrases))]
    held = {keyword for keyword in keywords() if keyword in line}
    found = [(*m.span(), rule) for rule in signature_rules() if rule.keyword in held for m in rule.pattern.finditer(line)]
    result["detections"] = [
        {
            "label": rule.label, "statement": rule.statement, "word": word - 1,
            "n_words": line.count(b" ", start, end) + 1, "confidence": rule.confidence,
        }
        for word, start, end, rule in places(uncovered(found))
    ]
    return result


def scan_texts(texts: pa.Array) -> pa.Array:
    return pa.array([scan_text(t.as_py()) for t in texts], RESULT)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: the number of words, the places of ``PHRASES`` and the
    detections of the signature rules, in order of their first word, counted from 0.

    The new column replaces one of that name. A null text has no words."""
    return docs.withColumn("licenses", F.arrow_udf(scan_texts, RESULT_SQL)(text_col))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: where the exact phrases stand, all licences found, and the confidence of the
    surest finding (0 without any)."""
    phrases, detections = F.col("licenses.phrases"), F.col("licenses.detections")

    def joined(*labels):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    return scan_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(phrases["label"], detections["label"]).alias("labels"),
        F.when(F.size(phrases) > 0, F.greatest(F.lit(0.5), F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0))))
        .otherwise(F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)))
        .alias("score"),
    )
