"""License scan: ordered signature rules over a text's words.

Words are runs of letters and digits (any character beyond ASCII counts as a
letter), with A-Z in lower case. Three fixed phrases are counted wherever their
words stand consecutively. Beside them there are two kinds of signatures: sentences
that are typical of a license's own text, and each known license's names in each of
several statement forms, from an SPDX tag down to a bare mention. After an SPDX tag
or "licensed under", a license's short identifier is enough. A signature is tried
only on texts that hold its keyword. A detection that lies inside one of higher
priority, or inside a longer one of the same priority, is dropped.

Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.llm.text import utf8

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, keyword that any statement of the license holds, and its names as patterns over words.
LICENSES = [
    ("apache-1.1", "apache", r"apache (?:software )?license (?:version |v ?)?1 1|apache 1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license (?:version |v ?)?2(?: 0)?|apache 2(?: 0)?|asl 2 0"),
    ("apache", "apache", r"apache (?:software |public )?license"),
    ("mit", "mit", r"mit(?: x11)? licen[sc]e|mit expat"),
    ("x11", "x11", r"x11 licen[sc]e|x consortium licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|two clause|simplified) bsd licen[sc]e|bsd 2 clause(?: licen[sc]e)?|freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|three clause|new|modified|revised) bsd licen[sc]e|bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|four clause|original) bsd licen[sc]e|bsd 4 clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public license (?:version |v ?)1"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license (?:version |v ?)2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license (?:version |v ?)3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl", "gpl", r"gnu gpl|gpl licen[sc]e"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license (?:version |v ?)2(?: 1)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public license (?:version |v ?)3(?: 0)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: (?:version |v ?)?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("gfdl", "documentation license", r"(?:gnu )?free documentation license(?: version 1 [123])?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v ?)?1 [01]"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:version |v ?)?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:version |v ?)?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cddl", "common development", r"common development and distribution license"),
    ("cpl-1.0", "common public", r"common public license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("eupl", "european union", r"european union public licen[sc]e(?: v? ?1 [012])?"),
    ("artistic-1.0", "artistic", r"artistic license (?:version |v ?)?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2.0", "python", r"python software foundation license|psf license"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?: (?:version |v ?)?1 1)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("odbl-1.0", "open database", r"open database licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "noncommercial noderivatives", r"creative commons attribution noncommercial noderivatives"),
    ("cc-by-nc-sa", "noncommercial sharealike", r"creative commons attribution noncommercial sharealike"),
    ("cc-by-nc", "attribution noncommercial", r"creative commons attribution noncommercial"),
    ("cc-by-nd", "attribution noderivatives", r"creative commons attribution noderivatives"),
    ("cc-by-sa", "attribution sharealike", r"creative commons attribution sharealike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] 0)?"),
]

# Label, keyword, and a sentence of the license's own text or of the notice that it asks for.
WORDINGS = [
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl-1.1", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "binary forms", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse or promote", r"names? of (?:its|the|any) (?:contributors|authors?|copyright holders?) may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "in compliance with the license", r"you may not use this (?:file|work|software) except in compliance with the license"),
    ("gpl", "is free software", r"is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "is free software", r"is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl-3.0", "is free software", r"is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "origin of this software", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("python-2.0", "psf", r"psf is making python available to licensee on an as is basis"),
    ("artistic-2.0", "standard version", r"you are permitted to use the standard version and create and use modified versions"),
]
WORDING_CONFIDENCE = 0.95

# Statement forms by falling priority, with the confidence that each gives.
FORMS = [
    (r"spdx license identifier (?:{})", 1.0),
    (r"(?:licen[sc]ed|available|released|distributed|published|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{})", 0.95),
    (r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{})", 0.9),
    (r"(?:redistribute it|use this file|use it|modify it)(?: and or modify it)? (?:except in compliance with|under) (?:the )?(?:terms of )?(?:the )?(?:{})", 0.9),
    (r"(?:copy|text|terms|conditions) of (?:the )?(?:{})", 0.7),
    (r"(?:{})", 0.5),
]
SHORT_FORMS = 2  # the first forms, after which a license's short identifier is enough
PHRASE_CONFIDENCE = 0.8

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def signatures() -> dict[bytes, list[tuple[int, str, float, re.Pattern]]]:
    """By keyword: (priority, label, confidence, pattern), 0 being the first priority."""
    rules: dict[bytes, list] = {}

    def add(keyword: str, priority: int, label: str, confidence: float, words: str) -> None:
        rules.setdefault(keyword.encode(), []).append((priority, label, confidence, re.compile(b" " + words.encode() + b"(?= )")))

    for label, keyword, sentence in WORDINGS:
        add(keyword, 0, label, WORDING_CONFIDENCE, sentence)
    for priority, (form, confidence) in enumerate(FORMS, start=1):
        for label, keyword, names in LICENSES:
            add(keyword, priority, label, confidence, form.format(names))
    for priority, (form, confidence) in enumerate(FORMS[:SHORT_FORMS], start=1):
        for label in dict.fromkeys(label for label, _, _ in LICENSES):
            identifier = label.replace("-", " ").replace(".", " ")
            add(f" {identifier} ", priority, label, confidence, form.format(identifier))
    return rules


def places(words: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words at which the phrase starts; ``words`` has one space before and after each word."""
    found, at = [], words.find(phrase)
    while at >= 0:
        found.append(words.count(b" ", 0, at))
        at = words.find(phrase, at + 1)
    return found


def outermost(found: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
    """The detections (start, end, priority, label, confidence) that lie inside none of higher or equal priority.

    Of equal places and priorities the first label stays. One pass by start
    remembers how far the detections of each priority have reached.
    """
    reached = [0] * (len(FORMS) + 1)
    kept = []
    for detection in sorted(found, key=lambda d: (d[0], -d[1], *d[2:])):
        _, end, priority, *_ = detection
        if max(reached[: priority + 1]) < end:
            kept.append(detection)
        reached[priority] = max(reached[priority], end)
    return kept


def detections(words: bytes, rules: dict) -> list[tuple[int, int, int, str, float]]:
    """(start, end, priority, label, confidence) of the accepted signatures, as offsets into ``words``."""
    return outermost(
        [
            (m.start(), m.end(), priority, label, confidence)
            for keyword, patterns in rules.items()
            if keyword in words
            for priority, label, confidence, pattern in patterns
            for m in pattern.finditer(words)
        ]
    )


def scanned(text: str = "text") -> Column:
    """Struct with the counts, places, labels and score of the text's license statements."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    phrases = [(b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
    built: list[dict] = []

    def scan(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(signatures())
        rows = []
        for value in texts:
            split = value.translate(WORD_BYTES).split()
            words = b" " + b" ".join(split) + b" "
            base = {label: found for phrase, label in phrases if (found := places(words, phrase))}
            more = detections(words, built[0])
            starts = [n for found in base.values() for n in found]
            score = max([PHRASE_CONFIDENCE * bool(base), *(confidence for *_, confidence in more)])
            labels = {*base, *(label for *_, label, _ in more)}
            rows.append((len(split), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    scan.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    types = ["bigint"] * 4 + ["string"] * 2 + ["double"]
    return F.pandas_udf(scan, ", ".join(f"{c} {t}" for c, t in zip(names, types)))(utf8(text))
