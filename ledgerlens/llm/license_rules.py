"""Signature rules for licence statements, in the order in which they count.

Rules are written for normalised text: lower-case words with one space between
them, so "GPL-3.0+" reads "gpl 3 0".  NAMES says how people call a licence, and
CLAUSES holds sentences that only one licence has.  Every name also makes a rule
for a grant ("released under the terms of ...") and every label one for its
SPDX tag.
"""

from __future__ import annotations

import re
from collections import Counter

# What a rule has seen, strongest first, and how sure that makes a scan.
LEVELS = {"tag": 1.0, "clause": 0.95, "grant": 0.9, "name": 0.75, "phrase": 0.5}

# Words that always count where they stand one after another, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label: names of the licence.  Some labels have several.
NAMES = """
0bsd: 0bsd
0bsd: zero clause bsd(?: licen[cs]e)?
0bsd: bsd zero clause(?: licen[cs]e)?
afl-2.1: academic free licen[cs]e (?:version |v)?2 1
afl-3.0: academic free licen[cs]e (?:version |v)?3(?: 0)?
agpl-1.0: affero general public licen[cs]e (?:version |v)?1(?: 0)?
agpl-3.0: gnu affero general public licen[cs]e (?:version |v)?3(?: 0)?
agpl-3.0: agpl v?3(?: 0)?
agpl-3.0: agplv3
agpl: gnu affero general public licen[cs]e
apache-1.0: apache(?: software)? licen[cs]e (?:version |v)?1 0
apache-1.1: apache(?: software)? licen[cs]e (?:version |v)?1 1
apache-2.0: apache(?: software)? licen[cs]e (?:version |v)?2(?: 0)?
apache-2.0: apache v?2(?: 0)?(?: licen[cs]e)?
apache: apache software licen[cs]e
apsl-2.0: apple public source licen[cs]e(?: version| v)?(?: 2 0)?
artistic-1.0: artistic licen[cs]e (?:version |v)?1(?: 0)?
artistic-2.0: artistic licen[cs]e (?:version |v)?2(?: 0)?
artistic: perl artistic licen[cs]e
beerware: beerware licen[cs]e
beerware: beer ware licen[cs]e
blueoak-1.0.0: blue oak model licen[cs]e(?: 1 0 0)?
bsd-2-clause: bsd 2 clause(?: licen[cs]e)?
bsd-2-clause: (?:two|2) clause bsd(?: licen[cs]e)?
bsd-2-clause: simplified bsd licen[cs]e
bsd-2-clause: freebsd licen[cs]e
bsd-3-clause: bsd 3 clause(?: licen[cs]e)?
bsd-3-clause: (?:three|3) clause bsd(?: licen[cs]e)?
bsd-3-clause: (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause: bsd 4 clause(?: licen[cs]e)?
bsd-4-clause: (?:original|old) bsd licen[cs]e
bsd: bsd(?: style)? licen[cs]e
bsl-1.1: business source licen[cs]e(?: 1 1)?
bsl-1.0: boost software licen[cs]e(?: version)?(?: 1 0)?
cc-by-1.0: cc by (?:version |v)?1 0
cc-by-1.0: creative commons attribution (?:version |v)?1 0
cc-by-2.0: cc by (?:version |v)?2 0
cc-by-2.0: creative commons attribution (?:version |v)?2 0
cc-by-2.5: cc by (?:version |v)?2 5
cc-by-2.5: creative commons attribution (?:version |v)?2 5
cc-by-3.0: cc by (?:version |v)?3 0
cc-by-3.0: creative commons attribution (?:version |v)?3 0
cc-by-4.0: cc by (?:version |v)?4 0
cc-by-4.0: creative commons attribution (?:version |v)?4 0
cc-by-sa-2.0: cc by sa (?:version |v)?2 0
cc-by-sa-2.0: creative commons attribution share ?alike (?:version |v)?2 0
cc-by-sa-2.5: cc by sa (?:version |v)?2 5
cc-by-sa-2.5: creative commons attribution share ?alike (?:version |v)?2 5
cc-by-sa-3.0: cc by sa (?:version |v)?3 0
cc-by-sa-3.0: creative commons attribution share ?alike (?:version |v)?3 0
cc-by-sa-4.0: cc by sa (?:version |v)?4 0
cc-by-sa-4.0: creative commons attribution share ?alike (?:version |v)?4 0
cc-by-nc-2.0: cc by nc (?:version |v)?2 0
cc-by-nc-2.0: creative commons attribution non ?commercial (?:version |v)?2 0
cc-by-nc-3.0: cc by nc (?:version |v)?3 0
cc-by-nc-3.0: creative commons attribution non ?commercial (?:version |v)?3 0
cc-by-nc-4.0: cc by nc (?:version |v)?4 0
cc-by-nc-4.0: creative commons attribution non ?commercial (?:version |v)?4 0
cc-by-nd-3.0: cc by nd (?:version |v)?3 0
cc-by-nd-3.0: creative commons attribution no ?deriv(?:ative)?s? (?:version |v)?3 0
cc-by-nd-4.0: cc by nd (?:version |v)?4 0
cc-by-nd-4.0: creative commons attribution no ?deriv(?:ative)?s? (?:version |v)?4 0
cc-by-nc-sa-3.0: cc by nc sa (?:version |v)?3 0
cc-by-nc-sa-3.0: creative commons attribution non ?commercial share ?alike (?:version |v)?3 0
cc-by-nc-sa-4.0: cc by nc sa (?:version |v)?4 0
cc-by-nc-sa-4.0: creative commons attribution non ?commercial share ?alike (?:version |v)?4 0
cc-by-nc-nd-3.0: cc by nc nd (?:version |v)?3 0
cc-by-nc-nd-3.0: creative commons attribution non ?commercial no ?deriv(?:ative)?s? (?:version |v)?3 0
cc-by-nc-nd-4.0: cc by nc nd (?:version |v)?4 0
cc-by-nc-nd-4.0: creative commons attribution non ?commercial no ?deriv(?:ative)?s? (?:version |v)?4 0
cc-by-sa: cc by sa
cc-by-nc: cc by nc
cc-by-nd: cc by nd
cc-by-nc-sa: cc by nc sa
cc-by-nc-nd: cc by nc nd
cc-by: creative commons attribution(?: licen[cs]e)?
cc0-1.0: cc0(?: 1 0)?(?: universal)?
cc0-1.0: creative commons zero(?: v?1 0)?(?: universal)?
cddl-1.0: common development and distribution licen[cs]e(?: version)?(?: 1 0)?
cddl-1.0: cddl(?: 1 0)?
cddl-1.1: cddl 1 1
cecill-2.1: cecill(?: free software)?(?: licen[cs]e)?(?: agreement)?(?: v?2 1)?
cpl-1.0: common public licen[cs]e(?: version| v)?(?: 1 0)?
cpal-1.0: common public attribution licen[cs]e
ecl-2.0: educational community licen[cs]e
epl-1.0: eclipse public licen[cs]e (?:version |v)?1(?: 0)?
epl-2.0: eclipse public licen[cs]e (?:version |v)?2(?: 0)?
epl: eclipse public licen[cs]e
elastic-2.0: elastic licen[cs]e(?: 2 0)?
eupl-1.1: european union public licen[cs]e (?:version |v)?1 1
eupl-1.2: european union public licen[cs]e (?:version |v)?1 2
eupl: european union public licen[cs]e
gfdl-1.2: gnu free documentation licen[cs]e (?:version |v)?1 2
gfdl-1.3: gnu free documentation licen[cs]e (?:version |v)?1 3
gfdl: gnu free documentation licen[cs]e
gpl-1.0: gnu general public licen[cs]e (?:version |v)?1(?: 0)?
gpl-2.0: gnu general public licen[cs]e (?:version |v)?2(?: 0)?
gpl-3.0: gnu general public licen[cs]e (?:version |v)?3(?: 0)?
gpl-2.0: gnu gpl (?:version |v)?2(?: 0)?
gpl-3.0: gnu gpl (?:version |v)?3(?: 0)?
gpl-2.0: gplv2
gpl-3.0: gplv3
gpl-2.0: gpl 2(?: 0)?(?: only)?
gpl-3.0: gpl 3(?: 0)?(?: only)?
gpl-2.0-or-later: gpl 2(?: 0)? or later
gpl-3.0-or-later: gpl 3(?: 0)? or later
gpl-2.0-or-later: gnu general public licen[cs]e (?:version |v)?2(?: 0)? or (?:any )?later
gpl-3.0-or-later: gnu general public licen[cs]e (?:version |v)?3(?: 0)? or (?:any )?later
gpl: gnu (?:gpl|general public licence)
hpnd: historical permission notice and disclaimer
icu: icu licen[cs]e
ijg: independent jpeg group (?:s )?licen[cs]e
isc: isc licen[cs]e
lgpl-2.0: gnu library general public licen[cs]e(?: (?:version |v)?2(?: 0)?)?
lgpl-2.1: gnu lesser general public licen[cs]e (?:version |v)?2 1
lgpl-3.0: gnu lesser general public licen[cs]e (?:version |v)?3(?: 0)?
lgpl-2.1: lgpl v?2 1
lgpl-2.1: lgplv2 1
lgpl-3.0: lgpl v?3(?: 0)?
lgpl-3.0: lgplv3
lgpl: gnu lesser general public licen[cs]e
libpng: libpng licen[cs]e
llama-2: llama 2 community licen[cs]e
llama-3: llama 3 community licen[cs]e
lppl-1.3c: latex project public licen[cs]e(?: version| v)?(?: 1 3c?)?
mit: mit licen[cs]e
mit: expat licen[cs]e
mit: x11 licen[cs]e
mit-0: mit no attribution(?: licen[cs]e)?
mpl-1.1: mozilla public licen[cs]e (?:version |v)?1 1
mpl-2.0: mozilla public licen[cs]e (?:version |v)?2(?: 0)?
mpl-2.0: mpl v?2(?: 0)?
mpl-2.0: mplv2(?: 0)?
mpl: mozilla public licen[cs]e
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
mulanpsl-2.0: mulan permissive software licen[cs]e(?: (?:version |v)?2)?
ncsa: (?:university of illinois )?ncsa open source licen[cs]e
odbl-1.0: open data(?: commons open)? database licen[cs]e(?: 1 0)?
odbl-1.0: odbl(?: 1 0)?
odc-by-1.0: open data commons attribution licen[cs]e(?: 1 0)?
ofl-1.1: sil open font licen[cs]e(?: version| v)?(?: 1 1)?
openrail-m: openrail m(?: licen[cs]e)?
openrail-m: open rail m(?: licen[cs]e)?
openssl: openssl licen[cs]e
osl-3.0: open software licen[cs]e(?: version| v)?(?: 3 0)?
pddl-1.0: public domain dedication and licen[cs]e
php-3.01: php licen[cs]e(?: version)?(?: 3 01)?
postgresql: postgresql licen[cs]e
psf-2.0: python software foundation licen[cs]e
public-domain: (?:dedicated to|released into|placed in) the public domain
python-2.0: python licen[cs]e
qpl-1.0: q public licen[cs]e
ruby: ruby licen[cs]e
sleepycat: sleepycat licen[cs]e
sspl-1.0: server side public licen[cs]e
unicode-dfs-2016: unicode licen[cs]e
unlicense: the unlicense
upl-1.0: universal permissive licen[cs]e
vim: vim licen[cs]e
w3c: w3c software(?: and document)?(?: notice and)? licen[cs]e
wtfpl: do what the f\\S* you want to public licen[cs]e
wtfpl: wtfpl
zlib: zlib(?: libpng)? licen[cs]e
zpl-2.1: zope public licen[cs]e
all-rights-reserved: all rights reserved
"""

# Label: a sentence or part of one that stands in no other licence.
CLAUSES = """
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
agpl-3.0: remote network interaction use with the gnu general public licen[cs]e
apache-1.1: the end user documentation included with the redistribution if any must include the following acknowledg
apache-2.0: unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis
apache-2.0: you may not use this file except in compliance with the licen[cs]e
artistic-1.0: the intent of this document is to state the conditions under which a package may be copied
artistic-2.0: this licen[cs]e establishes the terms under which a given free software package may be copied modified distributed
beerware: if we meet some day and you think this stuff is worth it you can buy me a beer
bsd-2-clause: redistributions in binary form must reproduce the above copyright notice this list of conditions
bsd-3-clause: neither the name of (?:\\S+ ){1,12}nor the names of (?:its|his|the) contributors may be used to endorse or promote products
bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledg
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
cc-by-4.0: https? creativecommons org licen[cs]es by 4 0
cc-by-sa-3.0: https? creativecommons org licen[cs]es by sa 3 0
cc-by-sa-4.0: https? creativecommons org licen[cs]es by sa 4 0
cc-by-nc-4.0: https? creativecommons org licen[cs]es by nc 4 0
cc-by-nd-4.0: https? creativecommons org licen[cs]es by nd 4 0
cc-by-nc-sa-4.0: https? creativecommons org licen[cs]es by nc sa 4 0
cc-by-nc-nd-4.0: https? creativecommons org licen[cs]es by nc nd 4 0
cc0-1.0: https? creativecommons org publicdomain zero 1 0
cc0-1.0: the person who associated a work with this deed has dedicated the work to the public domain
cddl-1.0: covered software is provided under this licen[cs]e on an as is basis without warranty of any kind
epl-2.0: the accompanying materials are made available under the terms of the eclipse public licen[cs]e
gfdl-1.3: with no invariant sections no front cover texts and no back cover texts
gpl-2.0: https? www gnu org licen[cs]es old licen[cs]es gpl 2 0
gpl-3.0: https? www gnu org licen[cs]es gpl 3 0
gpl-2.0-or-later: either version 2 of the licen[cs]e or at your option any later version
gpl-3.0-or-later: either version 3 of the licen[cs]e or at your option any later version
gpl-2.0: the licen[cs]es for most software are designed to take away your freedom to share and change it
gpl-3.0: the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
lgpl-2.1: either version 2 1 of the licen[cs]e or at your option any later version
lgpl-3.0: this version of the gnu lesser general public licen[cs]e incorporates the terms and conditions of version 3
libpng: the png reference library is supplied as is
mit: https? opensource org licen[cs]es mit
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mpl-1.1: the contents of this file are subject to the mozilla public licen[cs]e version 1 1
mpl-2.0: this source code form is subject to the terms of the mozilla public licen[cs]e
ncsa: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers
ofl-1.1: the fonts including any derivative works can be bundled embedded redistributed
openssl: this product includes software developed by the openssl project
php-3.01: this product includes php software freely available from
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
unlicense: this is free and unencumbered software released into the public domain
wtfpl: you just do what the f\\S* you want to
zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
"""

GRANT = ("(?:licen[cs]ed|released|distributed|published|available|provided|covered|shared)(?: \\S+){0,4} under "
         "(?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?")


def _lines(text: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in text.strip().splitlines()]


def required_words(pattern: str) -> list[str]:
    """Words that every match of ``pattern`` holds: those that it spells out, between mandatory spaces."""

    def stand_in(group: re.Match) -> str:
        ways = group[1].split("|")
        apart = all(way.startswith(" ") for way in ways) or all(way.endswith(" ") for way in ways)
        return " " if apart else "#"

    while "(" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(?:\{[0-9,]+\}|\??)", stand_in, pattern)
    pattern = re.sub(r"\S* \?\S*", " ", pattern)
    return sorted({word for word in pattern.split(" ") if re.fullmatch("[a-z0-9]+", word)})


def signature_rules() -> list[dict]:
    """All rules, strongest first: number, label, level (place in LEVELS), pattern and required words.

    The first of the required words is the one that the fewest rules need.
    """
    names, level = _lines(NAMES), {name: i for i, name in enumerate(LEVELS)}
    tags = [(label, "spdx licen[cs]e identifier " + re.sub("[^a-z0-9]+", " ", label)) for label in dict(names)]
    found = [*(("tag", *x) for x in tags), *(("clause", *x) for x in _lines(CLAUSES)),
             *(("grant", label, GRANT + name) for label, name in names), *(("name", *x) for x in names),
             *(("phrase", label, phrase) for phrase, label in PHRASES.items())]
    needed = [required_words(pattern) for _, _, pattern in found]
    uses = Counter(word for words in needed for word in words)
    return [{"rule": i, "label": label, "level": level[kind], "pattern": f"(?<![^ ])(?:{pattern})(?![^ ])",
             "words": sorted(words, key=uses.get)}
            for i, ((kind, label, pattern), words) in enumerate(zip(found, needed))]
