"""Detection rules for well-known licenses.

Each pattern is a regex over a text's lowercase words joined by single spaces, so "GPL-2.0" becomes "gpl 2 0". It must
match whole words, and every match must contain the rule's keyword as a word. Each table row lists a label, a keyword
and a pattern; "~" is shorthand for an optional "version" or "v" before a number.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule with a priority from 0 to 100. Unlabeled rules are not reported but still suppress matches."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    is_base: bool = False


# Phrases that are always reported, regardless of context.
_BASE_PHRASES = """
mit             mit             under the mit license
apache-2        apache          apache license version 2
cc-by-nc        nc              cc by nc
"""

# Statements that a license does not apply. They consume the start of the license name to suppress its match.
_NEGATIONS = """
-               under           (?:not|never|no longer) (?:licen[cs]ed|released|distributed) under (?:the |an? )?[^ ]+
-               compatible      (?:not )?compatible with (?:the )?[^ ]+
-               incompatible    incompatible with (?:the )?[^ ]+
-               domain          not (?:in|part of) the public domain
"""

# Machine-readable SPDX tags.
_SPDX_TAGS = """
0bsd            spdx            spdx license identifier 0bsd
afl-3           spdx            spdx license identifier afl 3 0
agpl-3          spdx            spdx license identifier agpl 3 0(?: only| or later)?
apache-1.1      spdx            spdx license identifier apache 1 1
apache-2        spdx            spdx license identifier apache 2 0
artistic-2      spdx            spdx license identifier artistic 2 0
bsd-2-clause    spdx            spdx license identifier bsd 2 clause
bsd-3-clause    spdx            spdx license identifier bsd 3 clause
bsd-4-clause    spdx            spdx license identifier bsd 4 clause
bsl-1           spdx            spdx license identifier bsl 1 0
busl-1.1        spdx            spdx license identifier busl 1 1
cc-by           spdx            spdx license identifier cc by [1-4] [05]
cc-by-nc        spdx            spdx license identifier cc by nc [1-4] [05]
cc-by-nc-nd     spdx            spdx license identifier cc by nc nd [1-4] [05]
cc-by-nc-sa     spdx            spdx license identifier cc by nc sa [1-4] [05]
cc-by-nd        spdx            spdx license identifier cc by nd [1-4] [05]
cc-by-sa        spdx            spdx license identifier cc by sa [1-4] [05]
cc0             spdx            spdx license identifier cc0 1 0
cddl            spdx            spdx license identifier cddl 1 [01]
epl-1           spdx            spdx license identifier epl 1 0
epl-2           spdx            spdx license identifier epl 2 0
eupl            spdx            spdx license identifier eupl 1 [012]
gfdl            spdx            spdx license identifier gfdl 1 [123](?: only| or later)?
gpl-1           spdx            spdx license identifier gpl 1 0(?: only| or later)?
gpl-2           spdx            spdx license identifier gpl 2 0(?: only| or later)?
gpl-3           spdx            spdx license identifier gpl 3 0(?: only| or later)?
isc             spdx            spdx license identifier isc
lgpl-2          spdx            spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1        spdx            spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3          spdx            spdx license identifier lgpl 3 0(?: only| or later)?
mit             spdx            spdx license identifier mit
mit-0           spdx            spdx license identifier mit 0
mpl-1.1         spdx            spdx license identifier mpl 1 1
mpl-2           spdx            spdx license identifier mpl 2 0
ms-pl           spdx            spdx license identifier ms pl
odbl            spdx            spdx license identifier odbl 1 0
ofl             spdx            spdx license identifier ofl 1 [01]
psf             spdx            spdx license identifier (?:psf|python) 2 0
unlicense       spdx            spdx license identifier unlicense
zlib            spdx            spdx license identifier zlib
"""

# Clauses from the license texts and their standard headers.
_CLAUSES = """
mit             hereby          permission is hereby granted free of charge to any person obtaining a copy of this
mit             portions        this permission notice shall be included in all copies or substantial portions
apache-2        asf             licensed to the apache software foundation asf under one or more contributor license
apache-2        reproduction    terms and conditions for use reproduction and distribution 1 definitions
apache-1.1      apache          the names apache and apache software foundation must not be used to endorse
bsd             redistribution  redistribution and use in source and binary forms with or without modifications?
bsd-3-clause    endorse         neither the names? of (?:[^ ]+ ){1,10}nor the names of (?:[^ ]+ ){2,7}used to endorse
bsd-4-clause    advertising     all advertising materials mentioning features or use of this software must display
isc             fee             for any purpose with or without fee is hereby granted provided that the above copyright
0bsd            fee             for any purpose with or without fee is hereby granted the software is provided
bsl-1           organization    to any person or organization obtaining a copy of the software and accompanying
zlib            misrepresented  the origin of this software must not be misrepresented
zlib            plainly         altered source versions must be plainly marked as such
unlicense       unencumbered    this is free and unencumbered software released into the public domain
gpl-3           copyleft        the gnu general public license is a free copyleft license for software
gpl-3           2007            gnu general public license version 3 29 june 2007
gpl-2           1991            gnu general public license version 2 june 1991
gpl-2           foundation      gnu general public license as published by the free software foundation (?:either )?~2
gpl-3           foundation      gnu general public license as published by the free software foundation (?:either )?~3
lgpl-2          library         gnu library general public license as published by (?:[^ ]+ ){4,5}~2
lgpl-2.1        lesser          gnu lesser general public license as published by (?:[^ ]+ ){4,5}~2 1
lgpl-3          lesser          gnu lesser general public license as published by (?:[^ ]+ ){4,5}~3
agpl-3          affero          gnu affero general public license as published by (?:[^ ]+ ){4,5}~3
agpl-3          cooperation     to ensure cooperation with the community in the case of network server software
gfdl            invariant       with no invariant sections no front cover texts and no back cover texts
mpl-2           mozilla         this source code form is subject to the terms of the mozilla public license(?: ~2 0)?
mpl-2           mpl             if a copy of the mpl was not distributed with this file
mpl-1.1         mozilla         the contents of this file are subject to the mozilla public license ~1 1
epl             eclipse         the accompanying program is provided under the terms of this eclipse public license
cpl             accompanying    the accompanying program is provided under the terms of this common public license
cddl            cddl            include this cddl header in each file
ofl             font            free of charge to any person obtaining a copy of the font software
postgresql      agreement       for any purpose without fee and without a written agreement is hereby granted
ncsa            restriction     to deal with the software without restriction
beerware        beer            you can buy me a beer in return
json            evil            the software shall be used for good not evil
cc0             waived          has waived all copyright and related or neighbou?ring rights
cc0             affirmer        affirmer hereby overtly fully permanently irrevocably and unconditionally waives
fsfap           royalty         are permitted in any medium without royalty provided the copyright notice
psf             psf             this license agreement is between the python software foundation psf
openssl         openssl         this product includes software developed by the openssl project
elastic-2       hosted          you may not provide the software to third parties as a hosted or managed service
commons-clause  sell            the license does not grant to you the right to sell the software
proprietary     prohibited      unauthori[sz]ed (?:copying|reproduction|use) (?:[^ ]+ ){0,8}is (?:strictly )?prohibited
proprietary     reproduced      no part of this (?:publication|book|work|document|website) may be reproduced
"""

# URLs where the licenses are published.
_LICENSE_URLS = """
apache-2        apache          apache org licenses license 2 0
apache-1.1      apache          apache org licenses license 1 1
apache-2        opensource      opensource org licenses? apache 2 0
mit             opensource      opensource org licenses? mit(?: license)?
mit             mit             mit license org
isc             opensource      opensource org licenses? isc(?: license)?
bsd-2-clause    opensource      opensource org licenses? bsd 2 clause
bsd-3-clause    opensource      opensource org licenses? bsd 3 clause
gpl-2           gnu             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3           gnu             gnu org licenses gpl 3 0
lgpl-2.1        gnu             gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3          gnu             gnu org licenses lgpl 3 0
agpl-3          gnu             gnu org licenses agpl(?: 3 0)?
gfdl            gnu             gnu org (?:licenses|copyleft) fdl
mpl-2           mozilla         mozilla org (?:en us )?mpl 2 0
epl-1           eclipse         eclipse org legal epl v10
epl-2           eclipse         eclipse org legal epl (?:2 0|v20)
bsl-1           boost           boost org license 1 0
cc-by           creativecommons creativecommons org licenses by [1-4] [05]
cc-by-sa        creativecommons creativecommons org licenses by sa
cc-by-nd        creativecommons creativecommons org licenses by nd
cc-by-nc        creativecommons creativecommons org licenses by nc
cc-by-nc-sa     creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd     creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc0             creativecommons creativecommons org publicdomain zero
public-domain   creativecommons creativecommons org (?:publicdomain mark|licenses publicdomain)
odbl            opendatacommons opendatacommons org licenses odbl
odc-by          opendatacommons opendatacommons org licenses by
pddl            opendatacommons opendatacommons org licenses pddl
ofl             sil             scripts sil org ofl
unlicense       unlicense       unlicense org
wtfpl           wtfpl           wtfpl net
"""

# Grant statements for licenses whose short name would be ambiguous on its own.
_GRANTS = """
mit             mit             (?:licen[cs]ed|released|distributed|available) under (?:the |an )?mit(?: licen[cs]e)?
mit             mit             under the terms of the mit(?: licen[cs]e)?
mit             lizenz          unter der mit lizenz
mit             licence         sous (?:la )?licence mit
mit             licencia        bajo (?:la )?licencia mit
mit             licença         sob a licença mit
isc             isc             (?:licen[cs]ed|released|distributed) under (?:the )?isc(?: licen[cs]e)?
apache-2        apache          (?:licen[cs]ed|released|distributed) under (?:the )?apache (?:licen[cs]e )?~2(?: 0)?
apache-2        apache          (?:licence|licencia|licença|licenza) apache ~2(?: 0)?
apache-2        lizenz          apache lizenz ~2(?: 0)?
zlib            zlib            under the zlib(?: libpng)? licen[cs]e
artistic        perl            under the same terms as perl itself
ruby            ruby            under the same terms as ruby(?: itself)?
public-domain   domain          (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain   domain          this (?:work|file|code|software|text|image) is in the public domain
"""

# Full license names and versioned short names.
_LICENSE_NAMES = """
apache-2        apache          apache (?:software )?(?:licen[cs]e )?~2 0
apache-1.1      apache          apache (?:software )?licen[cs]e ~1 1
mit             mit             mit (?:x11 )?licen[cs]ed?
mit             expat           expat licen[cs]e
mit-0           mit             mit no attribution
x11             x11             x11 licen[cs]e
isc             isc             isc licen[cs]e
0bsd            bsd             bsd zero clause|zero clause bsd
bsd-2-clause    bsd             bsd (?:2|two) clause|(?:2|two) clause bsd(?: licen[cs]e)?
bsd-2-clause    simplified      simplified bsd licen[cs]e
bsd-2-clause    freebsd         freebsd licen[cs]e
bsd-3-clause    bsd             bsd (?:3|three) clause|(?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause    bsd             (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause    bsd             bsd (?:4|four) clause|original bsd licen[cs]e
gpl-1           general         (?:gnu )?general public licen[cs]e (?:gpl )?~1(?: 0)?
gpl-2           general         (?:gnu )?general public licen[cs]e (?:gpl )?~2(?: 0)?
gpl-3           general         (?:gnu )?general public licen[cs]e (?:gpl )?~3(?: 0)?
gpl-2           general         version 2 of the gnu general public licen[cs]e
gpl-3           general         version 3 of the gnu general public licen[cs]e
gpl-2           gpl             (?:gnu )?gpl ~2(?: 0)?
gpl-3           gpl             (?:gnu )?gpl ~3(?: 0)?
gpl-2           gplv2           (?:gnu )?gplv2
gpl-3           gplv3           (?:gnu )?gplv3
lgpl-2          library         (?:gnu )?library general public licen[cs]e(?: ~2(?: 0)?)?
lgpl-2.1        lesser          (?:gnu )?lesser general public licen[cs]e (?:lgpl )?~2(?: 1)?
lgpl-3          lesser          (?:gnu )?lesser general public licen[cs]e (?:lgpl )?~3(?: 0)?
lgpl-2.1        lgpl            (?:gnu )?lgpl ~2 1
lgpl-3          lgpl            (?:gnu )?lgpl ~3(?: 0)?
lgpl-2.1        lgplv2          lgplv2 1
lgpl-3          lgplv3          lgplv3
agpl-3          affero          (?:gnu )?affero (?:general public licen[cs]e|gpl) (?:agpl )?~3(?: 0)?
agpl-3          agpl            (?:gnu )?agpl ~3(?: 0)?
agpl-3          agplv3          agplv3
gfdl            documentation   gnu free documentation licen[cs]e
mpl-1.1         mozilla         mozilla public licen[cs]e (?:mpl )?~1 1
mpl-2           mozilla         mozilla public licen[cs]e (?:mpl )?~2(?: 0)?
mpl-2           mpl             mpl ~2 0
epl-1           eclipse         eclipse public licen[cs]e (?:epl )?~1(?: 0)?
epl-2           eclipse         eclipse public licen[cs]e (?:epl )?~2(?: 0)?
edl             eclipse         eclipse distribution licen[cs]e
cpl             common          common public licen[cs]e
cpal            attribution     common public attribution licen[cs]e
cddl            development     common development and distribution licen[cs]e
eupl            european        european union public licen[cs]e
cecill          cecill          cecill(?: [bc])? licen[cs]e|licence cecill
artistic-2      artistic        artistic licen[cs]e ~2(?: 0)?
afl-3           academic        academic free licen[cs]e (?:afl )?~3(?: 0)?
osl             software        open software licen[cs]e
ecl             educational     educational community licen[cs]e
bsl-1           boost           boost software licen[cs]e
busl-1.1        business        business source licen[cs]e
sspl            server          server side public licen[cs]e
elastic-2       elastic         elastic licen[cs]e ~2(?: 0)?
ms-pl           microsoft       microsoft public licen[cs]e
ms-rl           reciprocal      microsoft reciprocal licen[cs]e
apsl            apple           apple public source licen[cs]e
upl             permissive      universal permissive licen[cs]e
ncsa            ncsa            (?:university of )?illinois ncsa open source licen[cs]e
psf             python          python software foundation licen[cs]e
php             php             php licen[cs]e ~3
postgresql      postgresql      postgresql licen[cs]e
openssl         openssl         openssl licen[cs]e
zpl             zope            zope public licen[cs]e
lppl            latex           latex project public licen[cs]e
ofl             font            (?:sil )?open font licen[cs]e
w3c             w3c             w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e
unicode         unicode         unicode (?:inc )?licen[cs]e
mulan           mulan           mulan (?:permissive software licen[cs]e|psl)
blue-oak        oak             blue oak model licen[cs]e
polyform        polyform        polyform (?:noncommercial|shield|small business|strict|perimeter|free trial)
openrail        openrail        (?:creativeml |bigscience )?openrail(?: m)?
cc-by           cc              cc by [1-4] [05]|cc by licen[cs]e
cc-by-sa        cc              cc by sa
cc-by-nd        cc              cc by nd
cc-by-nc        cc              cc by nc [1-4] [05]
cc-by-nc-sa     cc              cc by nc sa
cc-by-nc-nd     cc              cc by nc nd
cc-by           creative        creative commons attribution
cc-by-sa        attribution     (?:creative commons )?attribution share ?alike
cc-by-nd        attribution     (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc        attribution     (?:creative commons )?attribution non ?commercial
cc-by-nc-sa     attribution     (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd     attribution     (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by           namensnennung   creative commons namensnennung
cc-by-sa        namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa        partage         (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc        commerciale     (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa        atribución      (?:creative commons )?atribución compartir ?igual
cc-by-nc        atribución      (?:creative commons )?atribución no ?comercial
cc0             cc0             (?:creative commons )?cc0(?: 1 0)?
cc0             creative        creative commons zero
odbl            database        open database licen[cs]e
odc-by          attribution     open data commons attribution licen[cs]e
pddl            dedication      public domain dedication and licen[cs]e
cdla            community       community data licen[cs]e agreement
ogl             government      open government licen[cs]e
etalab          ouverte         licence ouverte
dl-de           datenlizenz     datenlizenz deutschland
free-art        art             free art licen[cs]e|licence art libre
"""

# Unversioned license families and rights-reserved notices.
_MENTIONS = """
apache          apache          apache (?:software )?licen[cs]e
bsd             bsd             bsd (?:style )?licen[cs]ed?
gpl             general         (?:gnu )?general public licen[cs]e
gpl             gpl             gnu gpl|gpl licen[cs]ed?
lgpl            lesser          (?:gnu )?lesser general public licen[cs]e
lgpl            lgpl            (?:gnu )?lgpl
agpl            affero          (?:gnu )?affero general public licen[cs]e
agpl            agpl            (?:gnu )?agpl
gfdl            gfdl            gfdl
mpl             mozilla         mozilla public licen[cs]e
epl             eclipse         eclipse public licen[cs]e
eupl            eupl            eupl
wtfpl           wtfpl           wtfpl
unlicense       unlicense       the unlicense
cc              creative        creative commons licen[cs]e
proprietary     reserved        all rights reserved
proprietary     vorbehalten     alle rechte vorbehalten
proprietary     réservés        tous droits réservés
proprietary     reservados      todos (?:los derechos|os direitos) reservados
proprietary     riservati       tutti i diritti riservati
proprietary     confidential    proprietary and confidential|confidential and proprietary
"""


def _parse_rules(table: str, priority: int, is_base: bool = False) -> list[LicenseRule]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicenseRule(
            None if label == "-" else label,
            keyword,
            pattern.replace("~", "(?:version |v ?)?"),
            priority,
            is_base,
        )
        for label, keyword, pattern in rows
    ]


RULES = (
    *_parse_rules(_SPDX_TAGS, 100),
    *_parse_rules(_NEGATIONS, 98),
    *_parse_rules(_CLAUSES, 95),
    *_parse_rules(_LICENSE_URLS, 90),
    *_parse_rules(_GRANTS, 85),
    *_parse_rules(_BASE_PHRASES, 80, is_base=True),
    *_parse_rules(_LICENSE_NAMES, 75),
    *_parse_rules(_MENTIONS, 40),
)
