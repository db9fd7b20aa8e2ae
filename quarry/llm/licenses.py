"""Licence notices in documents, found by ordered signature rules.

Rules match a text of lower-case words with single spaces. They are tried from the most to the
least specific, each only where its keyword occurs. What a rule matches is taken out of the
text, so a less specific rule can't find anything inside it: "apache license version 2 0" isn't
also an "apache license". Everything runs as Spark expressions over a document's row.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.quality_rules import let

# What separates words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = "\u0001"

# Licences: label, keyword, and patterns of its name, of its short identifier and of its address,
# all as words. A dash stands for no such pattern.
LICENCES = """
apache-2.0 | apache | apache (software )?license,? (version |v ?)?2( 0)? | apache 2 0 | apache org licenses license 2 0
apache-1.1 | apache | apache (software )?license (version |v ?)?1 1 | apache 1 1 | apache org licenses license 1 1
agpl-3.0 | affero | (gnu )?affero general public license( (version |v ?)?3( 0)?)? | agpl 3 0( only| or later)? | gnu org licenses agpl( 3 0)?
lgpl-3.0 | lesser | (gnu )?lesser general public license (version |v ?)?3( 0)? | lgpl 3 0( only| or later)? | gnu org licenses lgpl 3 0
lgpl-2.1 | lesser | (gnu )?lesser general public license (version |v ?)?2 1 | lgpl 2 1( only| or later)? | gnu org licenses old licenses lgpl 2 1
lgpl | general | (gnu )?(lesser|library) general public license | lgpl | gnu org (licenses|copyleft) lesser
gpl-3.0 | general | (gnu )?general public license (version |v ?)?3( 0)? | gpl 3 0( only| or later)? | gnu org licenses gpl 3 0
gpl-2.0 | general | (gnu )?general public license (version |v ?)?2( 0)? | gpl 2 0( only| or later)? | gnu org licenses old licenses gpl 2 0
gfdl | documentation | (gnu )?free documentation license | gfdl 1 [123] | gnu org (licenses|copyleft) fdl
mit | mit | (the )?mit license | mit | opensource org licenses mit( license)?
mit-0 | mit | mit no attribution( license)? | mit 0 | opensource org licenses mit 0
x11 | x11 | (the )?x11 license | x11 | -
bsd-2-clause | bsd | (simplified|freebsd|2 clause|two clause) bsd license | bsd 2 clause | opensource org licenses bsd 2 clause
bsd-3-clause | bsd | (new|modified|revised|3 clause|three clause) bsd license | bsd 3 clause | opensource org licenses bsd 3 clause
bsd-4-clause | bsd | (original|4 clause|four clause) bsd license | bsd 4 clause | -
0bsd | bsd | (zero clause|0 clause|free public) bsd license | 0bsd | opensource org licenses 0bsd
bsd | bsd | bsd( style)? license | bsd | opensource org licenses bsd license
isc | isc | (the )?isc license | isc | opensource org licenses isc( license)?
mpl-2.0 | mozilla | mozilla public license,? (version |v ?)?2( 0)? | mpl 2 0 | mozilla org mpl 2 0
mpl-1.1 | mozilla | mozilla public license,? (version |v ?)?1 1 | mpl 1 1 | mozilla org mpl 1 1
epl-2.0 | eclipse | eclipse public license (version |v ?)?2( 0)? | epl 2 0 | eclipse org legal epl (2 0|v20)
epl-1.0 | eclipse | eclipse public license (version |v ?)?1( 0)? | epl 1 0 | eclipse org legal epl v10
cddl-1.0 | distribution | common development and distribution license | cddl 1 [01] | opensource org licenses cddl( 1 0)?
cpl-1.0 | common | common public license (version |v ?)?1( 0)? | cpl 1 0 | opensource org licenses cpl 1 0
eupl | european | european union public licen[cs]e( (version |v ?)?1 [12])? | eupl 1 [12] | joinup ec europa eu [a-z ]*eupl
artistic-2.0 | artistic | (the )?artistic license (version |v ?)?2( 0)? | artistic 2 0 | opensource org licenses artistic( license)? 2 0
artistic-1.0 | artistic | (the )?artistic license | artistic 1 0( perl)? | opensource org licenses artistic license 1 0
boost-1.0 | boost | boost software license( (version |v ?)?1 0)? | bsl 1 0 | boost org license 1 0
zlib | zlib | zlib( libpng)? license | zlib | opensource org licenses zlib( license)?
libpng | libpng | libpng license | libpng( 2 0)? | -
unlicense | unlicense | (the )?unlicense | unlicense | unlicense org
wtfpl | fuck | do what the fuck you want to public license | wtfpl | wtfpl net
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?( public domain dedication)? | cc0 1 0 | creativecommons org publicdomain zero 1 0
cc-by-nc-sa | cc | cc by nc sa( [1234] [05])? | cc by nc sa [1234] [05] | creativecommons org licenses by nc sa( [1234] [05])?
cc-by-nc-nd | cc | cc by nc nd( [1234] [05])? | cc by nc nd [1234] [05] | creativecommons org licenses by nc nd( [1234] [05])?
cc-by-nc | cc | cc by nc( [1234] [05])? | cc by nc [1234] [05] | creativecommons org licenses by nc( [1234] [05])?
cc-by-sa | cc | cc by sa( [1234] [05])? | cc by sa [1234] [05] | creativecommons org licenses by sa( [1234] [05])?
cc-by-nd | cc | cc by nd( [1234] [05])? | cc by nd [1234] [05] | creativecommons org licenses by nd( [1234] [05])?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike( [1234] [05])? | - | -
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(ative)?s( [1234] [05])? | - | -
cc-by-nc | creative | creative commons attribution non ?commercial( [1234] [05])? | - | -
cc-by-sa | creative | creative commons attribution share ?alike( [1234] [05])? | - | -
cc-by-nd | creative | creative commons attribution no ?deriv(ative)?s( [1234] [05])? | - | -
ofl-1.1 | font | sil open font license( (version |v ?)?1 1)? | ofl 1 1 | scripts sil org ofl
odbl-1.0 | database | open (data commons open )?database license | odbl 1 0 | opendatacommons org licenses odbl
odc-by | commons | open data commons attribution license | odc by 1 0 | opendatacommons org licenses by
pddl-1.0 | dedication | public domain dedication and license | pddl 1 0 | opendatacommons org licenses pddl
psf-2.0 | license | (python software foundation|psf) license( (version |v ?)?2)? | psf 2 0 | docs python org [0-9 ]*license
php-3.01 | php | (the )?php license( (version |v ?)?3 0?1)? | php 3 0?1 | php net license
ruby | ruby | (the )?ruby license | ruby | -
ncsa | ncsa | (university of illinois )?ncsa open source license | ncsa | opensource org licenses ncsa
ms-pl | microsoft | microsoft public license | ms pl | opensource org licenses ms pl
ms-rl | microsoft | microsoft reciprocal license | ms rl | opensource org licenses ms rl
qpl-1.0 | public | q public license | qpl 1 0 | opensource org licenses qpl 1 0
afl-3.0 | academic | academic free license( (version |v ?)?3 0)? | afl 3 0 | opensource org licenses afl 3 0
osl-3.0 | open | open software license( (version |v ?)?3 0)? | osl 3 0 | opensource org licenses osl 3 0
ecl-2.0 | educational | educational community license( (version |v ?)?2 0)? | ecl 2 0 | opensource org licenses ecl 2 0
upl-1.0 | universal | universal permissive license( (version |v ?)?1 0)? | upl 1 0 | opensource org licenses upl
postgresql | postgresql | (the )?postgresql license | postgresql | opensource org licenses postgresql
openssl | openssl | openssl license | openssl | openssl org source license
busl-1.1 | business | business source license( (version |v ?)?1 1)? | busl 1 1 | mariadb com bsl11
sspl-1.0 | server | server side public license | sspl 1 0 | mongodb com licensing server side public license
elastic-2.0 | elastic | elastic license( (version |v ?)?2( 0)?)? | elastic 2 0 | elastic co licensing elastic license
"""

# Sentences of licence texts and general notices: label, keyword, pattern.
SENTENCES = """
mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | granted | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | compliance | you may not use this file except in compliance with the license
gpl | redistribute | this program is free software you can redistribute it and or modify
lgpl | redistribute | this library is free software you can redistribute it and or modify
mpl-2.0 | subject | this source code form is subject to the terms of the mozilla public license
zlib | provided | this software is provided as is without any express or implied warranty
boost-1.0 | granted | permission is hereby granted free of charge to any person or organization obtaining a copy
unlicense | unencumbered | this is free and unencumbered software released into the public domain
public-domain | domain | (released|placed|dedicated) (in|into|to) the public domain
public-domain | domain | (is|are) in the public domain
warranty | warrant | without warrant(y|ies) (or conditions )?of any kind
proprietary | proprietary | (confidential and proprietary|proprietary and confidential)
proprietary | unauthori | unauthori[sz]ed (copying|reproduction|distribution)[a-z ]{0,40} (prohibited|forbidden)
proprietary | permission | (may not|no part[a-z ]{0,40}) be (reproduced|copied|distributed)[a-z ]{0,60} without[a-z ]{0,20} permission
"""

# General notices, tried last.
GENERAL = """
gpl | general | (gnu )?general public license
gpl | gpl | (gnu )?gpl( ?v?[23])?
apache | apache | apache license
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
cc | creative | creative commons( license)?
cc-by | creative | creative commons attribution( [1234] [05])?
cc-by | cc | cc by( [1234] [05])?
reserved | reserved | (all|some|no) rights reserved
copyright | copyright | copyright( c)?( [12][0-9]{3})+
"""

# Base phrases with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Parts of words without which neither a phrase nor a rule can match.
HINTS = ("licen", "rights", "cc", "domain", "copyright", "copyleft", "warrant", "permi", "redistribut", "proprietary", "gpl", "wtfpl")
HINTS += ("commons", "attribution", "unauthori", "mozilla", "eclipse", "joinup", "scripts", "mariadb")
# Keywords that may be a part of a longer word. All others stand as words wherever their patterns match.
WORD_PARTS = ("gpl", "unauthori", "warrant")
FINDINGS = "array<struct<label: string, weight: double, keyword: string, pattern: string>>"


@dataclass(frozen=True)
class Rule:
    """A signature: what it says, how sure it is, a word or part of one that its pattern always has, and the pattern."""

    label: str
    weight: float
    keyword: str
    pattern: str


def _table(text: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in text.strip().split("\n")]


def rules() -> list[Rule]:
    """All rules in their order: identifiers, addresses, licence texts, grants, names, general notices.

    Identifiers come longest first, so that one isn't found at the beginning of another.
    """
    whole = lambda pattern: f"(?<= )(?:{pattern.replace(',?', '')})(?= )"
    licences, found = _table(LICENCES), []
    identifiers = sorted(((short, label) for label, _, _, short, _ in licences if short != "-"), key=lambda row: -len(row[0]))
    first_word = lambda short: re.match("[a-z0-9]+", short)[0]
    found += [Rule(label, 1.0, "spdx", whole(f"spdx license identifier {short}")) for short, label in identifiers]
    found += [Rule(label, 1.0, site.split(" ")[0], whole(site)) for label, _, _, _, site in licences if site != "-"]
    found += [Rule(label, 0.9, keyword, whole(pattern)) for label, keyword, pattern in _table(SENTENCES)]
    grant = "(?:licensed|released|distributed|available|published|provided) (?:under|subject to) (?:the )?(?:terms (?:of|and conditions of) )?(?:the )?"
    found += [Rule(label, 0.95, keyword, whole(f"{grant}(?:{name})")) for label, keyword, name, _, _ in licences]
    found += [Rule(label, 0.95, first_word(short), whole(f"{grant}{short} licen[cs]e")) for short, label in identifiers]
    found += [Rule(label, 0.95, first_word(short), whole(f"licensed under (?:the )?{short}")) for short, label in identifiers]
    found += [Rule(label, 0.8, keyword, whole(name)) for label, keyword, name, _, _ in licences]
    found += [Rule(label, 0.8, first_word(short), whole(f"{short} licen[cs]e")) for short, label in identifiers]
    return found + [Rule(label, 0.5, keyword, whole(pattern)) for label, keyword, pattern in _table(GENERAL)]


def normal_words(text: Column) -> Column:
    """Words of a lower-case text with one space around and between them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, SEPARATORS, " ")), F.lit(" "))


def may_have_notice(text: Column) -> Column:
    """Whether a lower-case text has any of the hints; most texts have none and need no further look."""
    some = F.lit(False)
    for hint in HINTS:
        some = some | F.contains(text, F.lit(hint))
    return some


def keywords_in(words: Column) -> Column:
    """Keywords of rules that stand in ``normal_words``.

    Many rules share a keyword, and nearly all keywords are words, so one look at each word of
    the text replaces a search through it for each rule.
    """
    strings = lambda values: F.array(*[F.lit(value) for value in values])
    whole = strings(sorted({rule.keyword for rule in rules()} - set(WORD_PARTS)))
    parts = F.filter(strings(WORD_PARTS), lambda part: F.contains(words, part))
    return F.concat(F.array_intersect(F.split(words, " "), whole), parts)


def notices(words: Column) -> Column:
    """What the rules find in ``normal_words``: ``array<struct<label, weight, text>>``, one for each rule that matches.

    ``text`` is the first passage that the rule matched.
    """
    known = F.from_json(F.lit(json.dumps([asdict(rule) for rule in rules()])), FINDINGS)
    start = F.struct(words.alias("left"), F.expr("CAST(array() AS array<struct<label: string, weight: double, text: string>>)").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        passage = F.regexp_extract_all(state["left"], rule["pattern"], F.lit(0))[0]
        entry = F.struct(rule["label"].alias("label"), rule["weight"].alias("weight"), passage.alias("text"))
        rest = F.regexp_replace(state["left"], rule["pattern"], F.lit(BREAK))
        taken = F.struct(rest.alias("left"), F.concat(state["found"], F.array(entry)).alias("found"))
        return F.when(F.rlike(state["left"], rule["pattern"]), taken).otherwise(state)

    possible = let(keywords_in(words), lambda held: F.filter(known, lambda rule: F.array_contains(held, rule["keyword"])))
    return F.aggregate(possible, start, step, lambda state: state["found"])


def phrase_places(words: Column, phrase: str) -> Column:
    """``struct<n, first, last>``: how often a phrase stands in ``normal_words``, and its first and last word number."""
    length = lambda part: F.regexp_count(part, F.lit("[^ ]+"))
    # Most texts don't have the phrase at all, which a plain search tells at less cost than a pattern.
    parts = F.when(~F.contains(words, F.lit(phrase)), F.array(words)).otherwise(F.split(words, f"(?<= ){phrase}(?= )"))

    def places(held: Column) -> Column:
        last = length(words) - length(F.element_at(held, -1)) - len(phrase.split(" "))
        there = F.size(held) > 1
        return F.struct((F.size(held) - 1).alias("n"), F.when(there, length(held[0])).alias("first"), F.when(there, last).alias("last"))

    return let(parts, places)


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, SEPARATORS), ""))
