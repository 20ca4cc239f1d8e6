"""Signature rules for licence mentions.

A rule is a pattern over the words of a text in lower case, one blank between
them.  Each line below names a licence: its label, a keyword that any mention
holds, and a pattern for its name.  Every name gives one rule per form of
mention; forms are ordered from the most to the least telling.
"""

from __future__ import annotations

import re
from typing import NamedTuple

LICENSES = r"""
mit | mit | mit
mit | expat | expat
x11 | x11 | (?:mit )?x11
apache-1.1 | apache | apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?1 1
apache-2 | apache | apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?
bsd-2-clause | bsd | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4-clause | bsd | (?:original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd)
0bsd | bsd | (?:zero clause bsd|0bsd|bsd zero clause)
gpl-1 | general public | gnu general public licen[sc]e{fsf}(?: version| v)? ?1(?: 0)?
gpl-1 | general public | version 1(?: 0)? of the gnu general public licen[sc]e
gpl-2 | general public | gnu general public licen[sc]e{fsf}(?: version| v)? ?2(?: 0)?
gpl-2 | general public | version 2(?: 0)? of the gnu general public licen[sc]e
gpl-2 | gpl | (?:gnu )?gpl ?(?:version |v )?v?2(?: 0)?
gpl-3 | general public | gnu general public licen[sc]e{fsf}(?: version| v)? ?3(?: 0)?
gpl-3 | general public | version 3(?: 0)? of the gnu general public licen[sc]e
gpl-3 | gpl | (?:gnu )?gpl ?(?:version |v )?v?3(?: 0)?
lgpl-2 | library general | gnu library general public licen[sc]e{fsf}(?: version| v)? ?2(?: 0)?
lgpl-2 | library general | version 2(?: 0)? of the gnu library general public licen[sc]e
lgpl-2.1 | lesser general | gnu lesser general public licen[sc]e{fsf}(?: version| v)? ?2 1
lgpl-2.1 | lesser general | version 2 1 of the gnu lesser general public licen[sc]e
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version |v )?v?2 1
lgpl-3 | lesser general | gnu lesser general public licen[sc]e{fsf}(?: version| v)? ?3(?: 0)?
lgpl-3 | lesser general | version 3(?: 0)? of the gnu lesser general public licen[sc]e
lgpl-3 | lgpl | (?:gnu )?lgpl ?(?:version |v )?v?3(?: 0)?
agpl-3 | affero | gnu affero general public licen[sc]e{fsf}(?: version| v)? ?3(?: 0)?
agpl-3 | affero | version 3(?: 0)? of the gnu affero general public licen[sc]e
agpl-3 | agpl | (?:gnu )?agpl ?(?:version |v )?v?3(?: 0)?
gfdl | free documentation | gnu free documentation licen[sc]e
mpl-1.1 | mozilla | mozilla public licen[sc]e(?: version| v)? ?1 1
mpl-2 | mozilla | mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
epl-1 | eclipse | eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
epl-2 | eclipse | eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
edl-1 | eclipse | eclipse distribution licen[sc]e
cddl-1 | common development | common development and distribution licen[sc]e
cpl-1 | common public | common public licen[sc]e
cpal-1 | common public attribution | common public attribution licen[sc]e
eupl-1.1 | european union | european union public licen[sc]e(?: version| v)? ?1 1
eupl-1.2 | european union | european union public licen[sc]e(?: version| v)? ?1 2
osl-3 | open software | open software licen[sc]e
afl-3 | academic free | academic free licen[sc]e
artistic-1 | artistic | artistic licen[sc]e(?: version| v)? ?1(?: 0)?
artistic-2 | artistic | artistic licen[sc]e(?: version| v)? ?2(?: 0)?
isc | isc | isc
zlib | zlib | (?:zlib libpng|zlib)
libpng | libpng | libpng
boost-1 | boost | boost software
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
wtfpl | fuck | do what the fuck you want to public
beerware | beer | beer ?ware
cc0-1 | cc0 | (?:creative commons )?cc0(?: 1 0)?
cc0-1 | creative commons | creative commons zero
cc-by | cc by | cc by(?: [1-4] [05])?
cc-by-sa | cc by sa | cc by sa(?: [1-4] [05])?
cc-by-nd | cc by nd | cc by nd(?: [1-4] [05])?
cc-by-nc | cc by nc | cc by nc(?: [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1-4] [05])?
cc-by | creative commons | creative commons attribution(?: [1-4] [05])?
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
odbl | open database | open (?:data commons open )?database
odc-by | open data commons | open data commons attribution
pddl | public domain dedication | open data commons public domain dedication(?: and)?
ofl-1.1 | open font | (?:sil )?open font
psf-2 | python software | python software foundation
postgresql | postgresql | postgresql
openssl | openssl | openssl
php-3 | php | php
ruby | ruby | ruby
vim | vim | vim
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
ms-pl | microsoft | microsoft public
ms-rl | microsoft | microsoft reciprocal
upl-1 | universal permissive | universal permissive
blue-oak-1 | blue oak | blue oak model
cecill-2 | cecill | cecill(?: free software)?
ecl-2 | educational community | educational community
json | json | json
lppl | latex project | latex project public
mulan-psl-2 | mulan | mulan (?:permissive software|psl)(?: v2)?
nasa-1.3 | nasa | nasa open source agreement
ntp | ntp | ntp
qpl | q public | q public
sleepycat | sleepycat | sleepycat
sspl-1 | server side public | server side public
busl-1.1 | business source | business source
elastic-2 | elastic | elastic(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?
polyform-nc | polyform | polyform non ?commercial
openrail-m | rail | (?:bigscience |creativeml )?open ?rail(?: \+?\+?m)?
llama | llama | llama(?: [2-4])? community
gemma | gemma | gemma terms of use
freetype | freetype | freetype(?: project)?
imagemagick | imagemagick | imagemagick
curl | curl | curl
w3c | w3c | w3c(?: software(?: notice)?(?: and)?)?
zpl-2.1 | zope | zope public
icu | icu | icu
unicode | unicode | unicode(?: inc)?
apsl-2 | apple public source | apple public source
sissl | sun industry | sun industry standards source
hpnd | historical permission | historical permission notice and disclaimer
rpl-1.5 | reciprocal public | reciprocal public
apache-1.1 | apache | apache(?: software)? licen[sc]e(?: version| v)? ?1 1
apache-2 | apache | apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?
elastic-2 | elastic | elastic licen[sc]e(?: version| v)? ?2(?: 0)?
lgpl-2 | lgpl | (?:gnu )?lgpl ?(?:version |v )?v?2(?: 0)?
gpl-1 | gpl | (?:gnu )?gpl ?(?:version |v )?v?1(?: 0)?
gfdl | gfdl | (?:gnu )?gfdl(?: 1 [1-3])?
mpl-1.1 | mpl | mpl ?(?:version |v )?v?1 1
mpl-2 | mpl | mpl ?(?:version |v )?v?2(?: 0)?
epl-1 | epl | epl ?(?:version |v )?v?1(?: 0)?
epl-2 | epl | epl ?(?:version |v )?v?2(?: 0)?
cddl-1 | cddl | cddl(?: 1 0)?
cpl-1 | cpl | cpl 1 0
cpal-1 | cpal | cpal 1 0
eupl-1.1 | eupl | eupl ?(?:version |v )?v?1 1
eupl-1.2 | eupl | eupl ?(?:version |v )?v?1 2
osl-3 | osl | osl 3 0
afl-3 | afl | afl 3 0
artistic-1 | artistic | artistic 1 0
artistic-2 | artistic | artistic 2 0
boost-1 | bsl | bsl 1 0
odbl | odbl | odbl(?: 1 0)?
odc-by | odc by | odc by(?: 1 0)?
pddl | pddl | pddl(?: 1 0)?
ofl-1.1 | ofl | (?:sil )?ofl 1 1
psf-2 | psf | psf 2 0
psf-2 | python | python 2 0
php-3 | php | php 3 01?
ms-pl | ms pl | ms pl
ms-rl | ms rl | ms rl
upl-1 | upl | upl 1 0
blue-oak-1 | blueoak | blueoak 1 0 0
cecill-2 | cecill | cecill 2 [01]
ecl-2 | ecl | ecl 2 0
lppl | lppl | lppl(?: 1 [0-3][ac]?)?
mulan-psl-2 | mulanpsl | mulanpsl 2 0
nasa-1.3 | nasa | nasa 1 3
qpl | qpl | qpl(?: 1 0)?
sspl-1 | sspl | sspl(?: 1 0)?
busl-1.1 | busl | busl 1 1
polyform-nc | polyform | polyform noncommercial 1 0 0
freetype | ftl | ftl
zpl-2.1 | zpl | zpl 2 1
unicode | unicode | unicode (?:dfs 201[56]|3 0|tou)
apsl-2 | apsl | apsl 2 0
sissl | sissl | sissl
hpnd | hpnd | hpnd
rpl-1.5 | rpl | rpl 1 5
"""

# Licences that are given by their text instead of their name, with label,
# keyword and pattern as above.
TEXTS = r"""
mit | obtaining a copy of this software | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | for any purpose with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | for any purpose with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
bsd-4-clause | in source and binary forms | {bsd}(?={clauses} all advertising materials )
bsd-3-clause | in source and binary forms | {bsd}(?!{clauses} all advertising materials )(?={clauses} (?:neither the name|may not be used to endorse|may be used to endorse) )
bsd-2-clause | in source and binary forms | {bsd}(?!{clauses} (?:all advertising materials|neither the name|may not be used to endorse|may be used to endorse) )
zlib | will the authors be held liable | provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | unencumbered | this is free and unencumbered software released into the public domain
"""
# What stands for {fsf}, {bsd} and {clauses} above.  The clauses end where the
# disclaimer or another licence begins; no such licence has 400 words of them.
PARTS = {"{fsf}": "(?: as published by the free software foundation)?(?: either)?",
         "{bsd}": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
         "{clauses}": "(?: (?!this software is provided|redistribution and use in source)[^ ]+){0,400}?"}

USED = r"(?:licen[sc]ed|released|distributed|published|available|provided|covered)(?: [^ ]+)? under"
# Names of other things too: only "licence" makes them one.
ORDINARY = {"curl", "icu", "imagemagick", "isc", "json", "ntp", "openssl", "php", "postgresql", "ruby", "unicode", "vim", "w3c"}
# Forms of mention: the share of certainty, and the pattern around the name.
FORMS = (
    (1.0, r"spdx licen[sc]e identifier {name}"),
    (0.95, USED + r"(?: the)?(?: terms of)?(?: the| an?)? {name}(?: licen[sc]e)?"),
    (0.7, r"{name} licen[sc]e"),
)
# Names that say "licence" themselves: the plain form needs no other.
COMPLETE = re.compile(r" licen\[sc\]e(?!\)\?)|gpl ")


class Rule(NamedTuple):
    keyword: str
    pattern: str
    order: int
    label: str


def _entries(lines: str) -> list[list[str]]:
    for part, pattern in PARTS.items():
        lines = lines.replace(part, pattern)
    return [[part.strip() for part in line.split(" | ")] for line in lines.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules; ``order`` is the place of the form in FORMS.  Texts of
    licences are as telling as the second."""
    rules = [Rule(keyword, f" {text}(?= )", 1, label) for label, keyword, text in _entries(TEXTS)]
    for order, (_, form) in enumerate(FORMS):
        for label, keyword, name in _entries(LICENSES):
            # A blank comes before every name; with it, "mpl" is not found in "example".
            keyword = f" {keyword}" if name.startswith(keyword) else keyword
            plain = order == len(FORMS) - 1 and COMPLETE.search(name)
            pattern = f" {name}(?: licen[sc]e)?" if plain else f" {form.format(name=name)}"
            if form.startswith(USED) and keyword.strip() in ORDINARY:
                pattern = pattern.removesuffix("(?: licen[sc]e)?") + " licen[sc]e"
            rules.append(Rule(keyword, f"{pattern}(?= )", order, label))
    return rules


# What the matches of all rules hold, but for those that hold USED.
NEEDED = ("licen", "spdx", "gpl", *sorted({keyword for _, keyword, _ in _entries(TEXTS)}))
