"""License detection signatures, ordered from highest to lowest priority.

Patterns match whole words in normalised text: lower-cased, stripped of ASCII punctuation and
separated by single spaces, so "CC BY-NC 4.0" becomes "cc by nc 4 0". They are based on the
licenses' public names, SPDX identifiers, URLs and standard wording. Labels are lower-case SPDX
identifiers where available.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_KEYWORDS_PER_SIGNATURE = 3


@dataclass(frozen=True)
class Signature:
    """A regex `pattern` that indicates `label` with a given `confidence`. If unlabelled, it only suppresses other matches."""

    label: str | None
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The longest literal words outside any regex group, which every match must contain."""
        masked_pattern, n_replaced = re.sub(r"\\.|\[[^]]*]", "#", self.pattern), 1
        while n_replaced:
            masked_pattern, n_replaced = re.subn(r"\([^()]*\)", "#", masked_pattern)
        words = (
            []
            if "|" in masked_pattern
            else re.sub(r" [?*{]", "#", masked_pattern).split(" ")
        )
        return sorted(filter(str.isalnum, words), key=len, reverse=True)[
            :_KEYWORDS_PER_SIGNATURE
        ]


_LICENSE = "licen[cs]e"
_VERSION = "(version |ver |v |v)?"
_NOT_UNDER = "not (licensed|released|distributed|available) under"
_SPDX_TAG_PREFIX = "spdx license identifier"
_CC_URL_PREFIX = "creativecommons org licenses"
_CC_NAME_PREFIX = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

# Negations and unrelated phrases that would otherwise match as license notices.
_FALSE_POSITIVES = (
    (None, "(not|never|no longer) in the public domain"),
    (None, f"{_NOT_UNDER} (the )?(gnu )?(general public license|[al]?gpl(v[23])?)"),
    (None, f"{_NOT_UNDER} (the |an? )?(mit|apache|bsd|mozilla public) {_LICENSE}"),
    (None, f"{_NOT_UNDER} (the |a )?(creative commons|cc by)"),
    (None, "public domain (name|names|registry|controller)"),
    (None, "(carburant|essence|station|voiture|bouteille|moteur) gpl"),
    (None, "[0-9]{2,3} cc by"),
)

_SPDX_TAGS = (
    ("mit-0", f"{_SPDX_TAG_PREFIX} mit 0"),
    ("mit", f"{_SPDX_TAG_PREFIX} mit"),
    ("apache-2.0", f"{_SPDX_TAG_PREFIX} apache 2 0"),
    ("apache-1.1", f"{_SPDX_TAG_PREFIX} apache 1 1"),
    ("0bsd", f"{_SPDX_TAG_PREFIX} 0bsd"),
    ("bsd-2-clause", f"{_SPDX_TAG_PREFIX} bsd 2 clause"),
    ("bsd-3-clause", f"{_SPDX_TAG_PREFIX} bsd 3 clause"),
    ("bsd-4-clause", f"{_SPDX_TAG_PREFIX} bsd 4 clause"),
    ("isc", f"{_SPDX_TAG_PREFIX} isc"),
    ("gpl-2.0", f"{_SPDX_TAG_PREFIX} gpl 2 0"),
    ("gpl-3.0", f"{_SPDX_TAG_PREFIX} gpl 3 0"),
    ("lgpl-2.0", f"{_SPDX_TAG_PREFIX} lgpl 2 0"),
    ("lgpl-2.1", f"{_SPDX_TAG_PREFIX} lgpl 2 1"),
    ("lgpl-3.0", f"{_SPDX_TAG_PREFIX} lgpl 3 0"),
    ("agpl-3.0", f"{_SPDX_TAG_PREFIX} agpl 3 0"),
    ("gfdl", f"{_SPDX_TAG_PREFIX} gfdl 1 [123]"),
    ("mpl-1.1", f"{_SPDX_TAG_PREFIX} mpl 1 1"),
    ("mpl-2.0", f"{_SPDX_TAG_PREFIX} mpl 2 0"),
    ("epl-1.0", f"{_SPDX_TAG_PREFIX} epl 1 0"),
    ("epl-2.0", f"{_SPDX_TAG_PREFIX} epl 2 0"),
    ("eupl", f"{_SPDX_TAG_PREFIX} eupl 1 [012]"),
    ("cddl", f"{_SPDX_TAG_PREFIX} cddl 1 [01]"),
    ("bsl-1.0", f"{_SPDX_TAG_PREFIX} bsl 1 0"),
    ("busl-1.1", f"{_SPDX_TAG_PREFIX} busl 1 1"),
    ("artistic-2.0", f"{_SPDX_TAG_PREFIX} artistic 2 0"),
    ("unlicense", f"{_SPDX_TAG_PREFIX} unlicense"),
    ("cc0-1.0", f"{_SPDX_TAG_PREFIX} cc0 1 0"),
    ("zlib", f"{_SPDX_TAG_PREFIX} zlib"),
    ("ofl", f"{_SPDX_TAG_PREFIX} ofl 1 [01]"),
    ("postgresql", f"{_SPDX_TAG_PREFIX} postgresql"),
    ("proprietary", f"{_SPDX_TAG_PREFIX} (licenseref )?(proprietary|unlicensed)"),
)

_LICENSE_URLS = (
    ("cc-by-nc-nd", f"{_CC_URL_PREFIX} by (nc nd|nd nc)"),
    ("cc-by-nc-sa", f"{_CC_URL_PREFIX} by nc sa"),
    ("cc-by-nc", f"{_CC_URL_PREFIX} by nc"),
    ("cc-by-nd", f"{_CC_URL_PREFIX} by nd"),
    ("cc-by-sa", f"{_CC_URL_PREFIX} by sa"),
    ("cc-by", f"{_CC_URL_PREFIX} by"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("agpl-3.0", "gnu org licenses agpl"),
    ("lgpl-2.1", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org licenses lgpl"),
    ("gpl-2.0", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org licenses gpl"),
    ("gfdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl", "gnu org copyleft gpl"),
    ("mit", "opensource org licenses? mit"),
    ("mit", "mit license org"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl net"),
    ("ofl", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons org licenses pddl"),
    ("ogl-uk", "nationalarchives gov uk doc open government licence"),
    ("lppl", "latex project org lppl"),
    ("php", "php net license"),
    ("artistic-2.0", "perlfoundation org artistic license (2 0|20)"),
)

_LICENSE_TEXTS = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "ofl",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "distribute this software for any purpose with or without fee is hereby granted the software",
    ),
    (
        "hpnd",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-3-clause",
        "be used to endorse or promote products derived from this software without specific prior",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor license agreements",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license",
    ),
    ("agpl", "modify it under the terms of the gnu affero general public"),
    ("lgpl", "modify it under the terms of the gnu (lesser|library) general public"),
    ("gpl", "you should have received a copy of the gnu general public license"),
    (
        "lgpl",
        "you should have received a copy of the gnu (lesser|library) general public license",
    ),
    (
        "agpl",
        "you should have received a copy of the gnu affero general public license",
    ),
    ("gfdl", "with no invariant sections (with )?no front cover texts"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "when distributing covered code include this cddl header"),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("beerware", "you can buy me a beer in return"),
    ("json", "the software shall be used for good not evil"),
    ("blessing", "in place of a legal notice here is a blessing"),
    ("artistic", "under the same terms as perl itself"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("cc0-1.0", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc-by",
        "permits unrestricted use distribution and reproduction in any medium provided the original",
    ),
    (
        "cc-by-nc",
        f"permits (unrestricted )?{_NC} (re ?)?use distribution and reproduction in any medium",
    ),
    (
        "ogl-uk",
        "contains public sector information licensed under the open government licence",
    ),
    (
        "us-government-work",
        "work of the (u s|us|united states) (federal )?government and is not subject to copyright",
    ),
    (
        "public-domain",
        "(released|placed|dedicated|donated) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "this (work|file|image|text|book|code|software|document) is in the public domain",
    ),
    (
        "reserved",
        "no part of this (publication|book|work|document|website|material) may be (reproduced|copied)",
    ),
    ("reserved", "may not be published broadcast rewritten or redistributed"),
    (
        "reserved",
        "reproduction in whole or in part without (prior )?(written )?permission is (strictly )?prohibited",
    ),
    (
        "proprietary",
        "unauthori[sz]ed (copying|reproduction|distribution) of this (file|software|material|document)",
    ),
    (
        "proprietary",
        "(proprietary and confidential|confidential and proprietary) information of",
    ),
    ("proprietary", "(software|product|application) is licensed not sold"),
    ("non-commercial", f"for (your )?personal (and )?{_NC} use only"),
    ("non-commercial", "may not be used for commercial purposes"),
    (
        "no-ai-training",
        "may not be used (for|to) train(ing)? (of )?(ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "rights (are )?reserved including (those |rights )?for text and data mining",
    ),
)

_FSF_VERSION_PREFIX = (
    f"(as published by the free software foundation (either )?)?{_VERSION}"
)

_VERSIONED_NAMES = (
    ("agpl-3.0", f"affero general public {_LICENSE} {_FSF_VERSION_PREFIX}3"),
    ("lgpl-3.0", f"lesser general public {_LICENSE} {_FSF_VERSION_PREFIX}3"),
    ("lgpl-2.1", f"lesser general public {_LICENSE} {_FSF_VERSION_PREFIX}2 1"),
    ("lgpl-2.0", f"library general public {_LICENSE} {_FSF_VERSION_PREFIX}2"),
    ("gpl-3.0", f"general public {_LICENSE} {_FSF_VERSION_PREFIX}3"),
    ("gpl-2.0", f"general public {_LICENSE} {_FSF_VERSION_PREFIX}2"),
    ("gpl-1.0", f"general public {_LICENSE} {_FSF_VERSION_PREFIX}1"),
    ("agpl-3.0", f"agpl {_VERSION}3"),
    ("agpl-3.0", "agplv3"),
    ("lgpl-3.0", f"lgpl {_VERSION}3"),
    ("lgpl-3.0", "lgplv3"),
    ("lgpl-2.1", f"lgpl {_VERSION}2 1"),
    ("lgpl-2.1", "lgplv2 1"),
    ("gpl-3.0", f"gpl {_VERSION}3"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", f"gpl {_VERSION}2"),
    ("gpl-2.0", "gplv2"),
    ("gfdl-1.3", f"free documentation {_LICENSE} {_VERSION}1 3"),
    ("gfdl-1.2", f"free documentation {_LICENSE} {_VERSION}1 2"),
    ("apache-2.0", f"apache (software )?{_LICENSE} {_VERSION}2( 0)?"),
    ("apache-2.0", f"apache {_VERSION}2( 0)? {_LICENSE}"),
    ("apache-1.1", f"apache (software )?{_LICENSE} {_VERSION}1 1"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-4-clause", f"((4|four) clause|original) bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-3-clause", f"((3|three) clause|new|modified|revised) bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-2-clause", f"((2|two) clause|simplified) bsd {_LICENSE}"),
    ("0bsd", "bsd zero clause"),
    ("mit-0", "mit no attribution"),
    ("mpl-2.0", f"mozilla public {_LICENSE} {_VERSION}2( 0)?"),
    ("mpl-1.1", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", f"mpl {_VERSION}2 0"),
    ("epl-2.0", f"eclipse public {_LICENSE} {_VERSION}2 0"),
    ("epl-1.0", f"eclipse public {_LICENSE} {_VERSION}1 0"),
    ("eupl", f"eupl {_VERSION}1 [012]"),
    ("artistic-2.0", f"artistic {_LICENSE} {_VERSION}2( 0)?"),
    ("artistic-1.0", f"artistic {_LICENSE} {_VERSION}1 0"),
    ("afl-3.0", f"academic free {_LICENSE} {_VERSION}3 0"),
    ("osl-3.0", f"open software {_LICENSE} {_VERSION}3 0"),
    ("elastic-2.0", f"elastic {_LICENSE} {_VERSION}2( 0)?"),
    ("cc0-1.0", "cc0 1 0"),
    ("cc-by-nc-nd", f"{_CC_NAME_PREFIX} {_NC} {_ND}"),
    ("cc-by-nc-sa", f"{_CC_NAME_PREFIX} {_NC} {_SA}"),
    ("cc-by-nc", f"{_CC_NAME_PREFIX} {_NC}"),
    ("cc-by-nd", f"{_CC_NAME_PREFIX} {_ND}"),
    ("cc-by-sa", f"{_CC_NAME_PREFIX} {_SA}"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "cc by [1-4] [05]"),
    (
        "cc-by-nc",
        "creative commons namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "creative commons namensnennung keine bearbeitung(en)?"),
    ("cc-by-sa", "namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nc", f"{_CC_NAME_PREFIX} pas d[ ’]utilisation commerciale"),
    ("cc-by-nd", f"{_CC_NAME_PREFIX} pas de modification"),
    ("cc-by-sa", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "creative commons (atribución|reconocimiento) no ?comercial"),
    (
        "cc-by-nd",
        "creative commons (atribución|reconocimiento) sin ?(obra ?)?derivadas?",
    ),
    ("cc-by-sa", "creative commons (atribución|reconocimiento) compartir ?igual"),
    ("dl-de-by-2.0", f"datenlizenz deutschland namensnennung {_VERSION}2 0"),
    ("dl-de-zero-2.0", f"datenlizenz deutschland zero {_VERSION}2 0"),
    ("etalab-2.0", f"licence ouverte (open licence )?{_VERSION}2 0"),
)

_NAMES = (
    ("agpl", f"affero general public {_LICENSE}"),
    ("lgpl", f"(lesser|library) general public {_LICENSE}"),
    ("gpl", f"gnu general public {_LICENSE}"),
    ("gpl", "gnu gpl"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general (de )?gnu"),
    ("gfdl", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gnu lizenz für freie dokumentation"),
    ("gfdl", "licence de documentation libre gnu"),
    ("mit", "mit license"),
    ("mit", "mit licence"),
    ("mit", "mit licensed"),
    ("mit", "licensed under mit"),
    ("mit", "license mit"),
    ("mit", "sous licence mit"),
    ("mit", "licencia mit"),
    ("mit", "unter der mit lizenz"),
    ("mit", f"expat {_LICENSE}"),
    ("x11", f"x11 {_LICENSE}"),
    ("apache", f"apache (software )?({_LICENSE}|lizenz)"),
    ("apache", "(licence|licencia) apache"),
    ("bsd", f"bsd (style )?({_LICENSE}d?|lizenz)"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("isc", f"isc {_LICENSE}"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("npl", f"netscape public {_LICENSE}"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", f"common public {_LICENSE}"),
    ("cpal-1.0", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", f"ibm public {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("eupl", f"european union public {_LICENSE}"),
    ("cecill", f"cecill ([bc] )?(free software )?{_LICENSE}"),
    ("cecill", "licence cecill"),
    ("bsl-1.0", f"boost software {_LICENSE}"),
    ("zlib", f"zlib (libpng )?{_LICENSE}"),
    ("psf-2.0", f"python software foundation {_LICENSE}"),
    ("php", f"php {_LICENSE}"),
    ("ruby", f"under the ruby {_LICENSE}"),
    ("artistic", f"perl artistic {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("oldap", f"openldap public {_LICENSE}"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("ecl", f"educational community {_LICENSE}"),
    ("upl-1.0", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", f"blue oak model {_LICENSE}"),
    ("mulanpsl", f"mulan (psl|permissive software {_LICENSE})"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", f"apple public source {_LICENSE}"),
    ("qpl-1.0", f"q public {_LICENSE}"),
    ("zpl", f"zope public {_LICENSE}"),
    ("sleepycat", f"sleepycat {_LICENSE}"),
    ("nasa-1.3", "nasa open source agreement"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("w3c", f"w3c (software|document|software and document) (notice and )?{_LICENSE}"),
    ("ofl", f"open font {_LICENSE}"),
    ("ubuntu-font-1.0", f"ubuntu font {_LICENSE}"),
    ("rpl", f"reciprocal public {_LICENSE}"),
    ("spl-1.0", f"sun public {_LICENSE}"),
    ("lpl", f"lucent public {_LICENSE}"),
    ("erlpl-1.1", f"erlang public {_LICENSE}"),
    ("efl", f"eiffel forum {_LICENSE}"),
    ("cern-ohl", f"cern open hardware {_LICENSE}"),
    ("shl", f"solderpad hardware {_LICENSE}"),
    ("cal-1.0", f"cryptographic autonomy {_LICENSE}"),
    ("unlicense", "the unlicense"),
    ("wtfpl", "wtfpl"),
    ("beerware", f"beer ware {_LICENSE}"),
    ("sspl-1.0", f"server side public {_LICENSE}"),
    ("busl-1.1", f"business source {_LICENSE}"),
    ("fsl", f"functional source {_LICENSE}"),
    ("commons-clause", f"commons clause {_LICENSE} condition"),
    (
        "polyform",
        f"polyform (noncommercial|small business|shield|strict|perimeter) {_LICENSE}",
    ),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", f"openrail (m )?{_LICENSE}"),
    ("openrail", f"responsible ai {_LICENSE}"),
    ("odbl-1.0", f"open database {_LICENSE}"),
    ("odc-by-1.0", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", f"public domain dedication and {_LICENSE}"),
    ("cdla", f"community data {_LICENSE} agreement"),
    ("ogl-canada-2.0", "open government licence canada"),
    ("ogl-uk", "open government licence"),
    ("opl-uk-3.0", "open parliament licence"),
    ("nlod", f"norwegian {_LICENSE} for open government data"),
    ("opubl-1.0", f"open publication {_LICENSE}"),
    ("open-game", f"open game {_LICENSE}"),
    ("lal", f"free art {_LICENSE}"),
    ("lal", "licence art libre"),
    ("cc0-1.0", "creative commons (zero|cc0)"),
    ("cc-by", _CC_NAME_PREFIX),
    ("cc-by", "creative commons (namensnennung|atribución|reconocimiento|paternité)"),
    ("public-domain", "public domain (mark|dedication)"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("reserved", "all rights reserved"),
    ("reserved", "alle rechte vorbehalten"),
    ("reserved", "tous droits réservés"),
    ("reserved", "todos los derechos reservados"),
    ("reserved", "reservados todos los derechos"),
    ("reserved", "tutti i diritti (sono )?riservati"),
    ("reserved", "todos os direitos reservados"),
    ("reserved", "alle rechten voorbehouden"),
    ("reserved", "wszelkie prawa zastrzeżone"),
)

_MENTIONS = (
    ("gpl", "general public license"),
    ("cc-by", "cc by"),
    ("cc0-1.0", "cc0"),
    ("agpl", "agpl"),
    ("lgpl", "lgpl"),
    ("gpl", "gpl"),
    ("gfdl", "gfdl"),
    ("odbl-1.0", "odbl"),
    ("creative-commons", f"creative commons ({_LICENSE}|lizenz)"),
    ("creative-commons", "some rights reserved"),
    ("public-domain", "ist gemeinfrei"),
    ("public-domain", "dans le domaine public"),
    ("public-domain", "in the public domain"),
)

SIGNATURES = tuple(
    Signature(label, pattern, confidence)
    for confidence, group in (
        (0.0, _FALSE_POSITIVES),
        (1.0, _SPDX_TAGS),
        (0.95, _LICENSE_URLS),
        (0.9, _VERSIONED_NAMES),
        (0.85, _LICENSE_TEXTS),
        (0.8, _NAMES),
        (0.5, _MENTIONS),
    )
    for label, pattern in group
)
