"""License detection rules used by `licenses`, in order of precedence.

Patterns are matched against normalized text (lowercase words joined by single spaces), so
"Apache-2.0" becomes ``apache 2 0``. Matches start and end at word boundaries. A rule is evaluated only
on texts that contain one of its keywords, so every match of its pattern must include a keyword.
"""

from __future__ import annotations

from typing import NamedTuple

# Priorities in ascending order, from a weak hint to an explicit statement that a license does not apply.
HINT, FAMILY, NAME, WORDING, DENIAL = range(5)

# Confidence that a text contains license terms, indexed by the finding's priority.
CONFIDENCE = (0.3, 0.6, 0.85, 1.0, 0.0)


class Rule(NamedTuple):
    """A license detection rule. A rule with no ``label`` only suppresses findings within its matched span."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int


_LICENSE = "licen[cs]e"
_OPTIONAL_LICENSE = f"(?: {_LICENSE})?"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_ANY_LICENSE = f"(?:[^ ]+ ){{1,5}}?{_LICENSE}(?: (?:version |v ?)?[0-9](?: [0-9])?)?"
_OR_LATER = " or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_PUBLISHED_BY_FSF = "(?: as published by the free software foundation(?: either)?)?"
_GPL = f"(?:gnu )?(?:general {_PUBLIC_LICENSE}{_PUBLISHED_BY_FSF}|gpl)"
_LGPL = (
    f"(?:gnu )?(?:(?:lesser|library) general {_PUBLIC_LICENSE}{_PUBLISHED_BY_FSF}|lgpl)"
)
_AGPL = f"(?:gnu )?(?:affero general {_PUBLIC_LICENSE}{_PUBLISHED_BY_FSF}|agpl)"
_GFDL = f"(?:gnu )?(?:free documentation {_LICENSE}|gfdl)"
_OF_THE_LICENSE = f"(?: of the {_LICENSE})?"
_CC_BY = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:s|atives|ative works))"
_CC_KEYWORDS = "cc creative creativecommons"
_GPL_WORDS = "general gpl gplv1 gplv2 gplv3"
_LGPL_WORDS = "general lgpl lgplv2 lgplv3"


def _version_pattern(version: str) -> str:
    """Build a regex that matches a version written as, for example, "version 2.0", "v2" or "2.0"."""
    digits = version.replace(".0", "(?: 0)?").replace(".", " ")
    return f" (?:version |v ?)?{digits}"


def _gnu_version_pattern(version: str) -> str:
    """Build a version regex that also matches a suffix on the license name, as in "GPLv3"."""
    return f"(?:{_version_pattern(version)}|v{version.removesuffix('.0').replace('.', ' ')}){_OF_THE_LICENSE}"


# Each entry is a (label, space-separated keywords, pattern) tuple.

_DENIAL_RULES = (
    (
        None,
        "under",
        f"not (?:licen[cs]ed|released|distributed|available) under {_ANY_LICENSE}",
    ),
    (
        None,
        "longer",
        f"no longer (?:licen[cs]ed|released|available) under {_ANY_LICENSE}",
    ),
    (None, "incompatible", f"incompatible with {_ANY_LICENSE}"),
    (None, "domain", "not (?:yet )?in the public domain"),
    (None, "source", "not (?:free or )?open source(?: software)?"),
)

_WORDING_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,14}?may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    ("perl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "gutenberg",
        "gutenberg",
        f"re use it under the terms of the project gutenberg {_LICENSE}",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "provide the software to third parties as a hosted or managed service",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    ("proprietary", "reproduced", "no part of this (?:[^ ]+ ){1,2}?may be reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|use|reproduction) (?:[^ ]+ ){0,8}?prohibited",
    ),
    (
        "proprietary",
        "confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-ai-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights (?:are )?reserved including (?:those )?for text and data mining",
    ),
)

_NAME_RULES = (
    (
        "agpl-3.0-or-later",
        "affero agpl agplv3",
        _AGPL + _gnu_version_pattern("3.0") + _OR_LATER,
    ),
    ("agpl-3.0", "affero agpl agplv3", _AGPL + _gnu_version_pattern("3.0")),
    ("agpl-1.0", "affero agpl agplv1", _AGPL + _gnu_version_pattern("1.0")),
    ("lgpl-3.0-or-later", _LGPL_WORDS, _LGPL + _gnu_version_pattern("3.0") + _OR_LATER),
    ("lgpl-2.1-or-later", _LGPL_WORDS, _LGPL + _gnu_version_pattern("2.1") + _OR_LATER),
    ("lgpl-2.0-or-later", _LGPL_WORDS, _LGPL + _gnu_version_pattern("2.0") + _OR_LATER),
    ("lgpl-3.0", _LGPL_WORDS, _LGPL + _gnu_version_pattern("3.0")),
    ("lgpl-2.1", _LGPL_WORDS, _LGPL + _gnu_version_pattern("2.1")),
    ("lgpl-2.0", _LGPL_WORDS, _LGPL + _gnu_version_pattern("2.0")),
    ("gpl-3.0-or-later", _GPL_WORDS, _GPL + _gnu_version_pattern("3.0") + _OR_LATER),
    ("gpl-2.0-or-later", _GPL_WORDS, _GPL + _gnu_version_pattern("2.0") + _OR_LATER),
    ("gpl-1.0-or-later", _GPL_WORDS, _GPL + _gnu_version_pattern("1.0") + _OR_LATER),
    (
        "gpl-2.0-with-classpath",
        "classpath",
        _GPL + _gnu_version_pattern("2.0") + "(?: only)? with (?:the )?classpath",
    ),
    ("gpl-3.0", _GPL_WORDS, _GPL + _gnu_version_pattern("3.0")),
    ("gpl-2.0", _GPL_WORDS, _GPL + _gnu_version_pattern("2.0")),
    ("gpl-1.0", _GPL_WORDS, _GPL + _gnu_version_pattern("1.0")),
    ("gfdl-1.3", "documentation gfdl", _GFDL + _version_pattern("1.3")),
    ("gfdl-1.2", "documentation gfdl", _GFDL + _version_pattern("1.2")),
    ("gfdl-1.1", "documentation gfdl", _GFDL + _version_pattern("1.1")),
    (
        "apache-2.0-with-llvm",
        "llvm",
        f"apache{_OPTIONAL_LICENSE}{_version_pattern('2.0')} with llvm exceptions?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache(?: software)?{_OPTIONAL_LICENSE}{_version_pattern('2.0')}(?! [1-9] )",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-1.1",
        "apache",
        f"apache(?: software)?{_OPTIONAL_LICENSE}{_version_pattern('1.1')}",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache(?: software)? {_LICENSE}{_version_pattern('1.0')}",
    ),
    ("mit-0", "mit", f"mit (?:0|no attribution){_OPTIONAL_LICENSE}"),
    ("mit", "mit", f"(?:mit|mit x11|mit expat) (?:{_LICENSE}d?|lizenz)"),
    (
        "mit",
        "mit",
        "(?:licen[cs]e|licencia|licenza|identifier|opensource org licenses) mit(?! 0)",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause-clear",
        "bsd",
        f"(?:bsd 3 clause clear|clear bsd){_OPTIONAL_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:4|four) clause bsd|original bsd){_OPTIONAL_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd){_OPTIONAL_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd){_OPTIONAL_LICENSE}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-1-clause",
        "bsd",
        f"(?:bsd 1 clause|(?:1|one) clause bsd){_OPTIONAL_LICENSE}",
    ),
    (
        "0bsd",
        "0bsd bsd",
        f"(?:0bsd|bsd zero clause|zero clause bsd){_OPTIONAL_LICENSE}",
    ),
    ("cc-by-nc-nd", _CC_KEYWORDS, _CC_BY + _NC + _ND),
    ("cc-by-nc-sa", _CC_KEYWORDS, _CC_BY + _NC + _SA),
    ("cc-by-nc", _CC_KEYWORDS, _CC_BY + _NC),
    ("cc-by-nd", _CC_KEYWORDS, _CC_BY + _ND),
    ("cc-by-sa", _CC_KEYWORDS, _CC_BY + _SA),
    ("cc-by", _CC_KEYWORDS, _CC_BY),
    (
        "cc0-1.0",
        "cc0 zero",
        "(?:(?:creative commons )?cc0|(?:cc|creative commons) zero|org publicdomain zero)",
    ),
    ("public-domain-mark", "mark", "(?:public domain mark|org publicdomain mark)"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla {_PUBLIC_LICENSE}|mpl){_version_pattern('2.0')}",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla {_PUBLIC_LICENSE}|mpl){_version_pattern('1.1')}",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla {_PUBLIC_LICENSE}|mpl){_version_pattern('1.0')}",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse {_PUBLIC_LICENSE}{_version_pattern('2.0')}|epl 2 0)",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse {_PUBLIC_LICENSE}{_version_pattern('1.0')}|epl 1 0|legal epl v10)",
    ),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl){_version_pattern('1.1')}",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl){_version_pattern('1.0')}",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union {_PUBLIC_LICENSE}|eupl){_version_pattern('1.2')}",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union {_PUBLIC_LICENSE}|eupl){_version_pattern('1.1')}",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"artistic(?: {_LICENSE}{_version_pattern('2.0')}| 2 0)",
    ),
    (
        "artistic-1.0",
        "artistic",
        f"artistic(?: {_LICENSE}{_version_pattern('1.0')}| 1 0)",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}{_version_pattern('3.0')}|afl 3 0)",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl){_version_pattern('2.1')}",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}{_version_pattern('3.0')}|osl 3 0)",
    ),
    (
        "osl-2.1",
        "software osl",
        f"(?:open software {_LICENSE}|osl){_version_pattern('2.1')}",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}{_version_pattern('2.0')}|ecl 2 0)",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill{_OPTIONAL_LICENSE}{_version_pattern('2.1')}"),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:sil )?(?:open font {_LICENSE}|ofl){_version_pattern('1.1')}",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project {_PUBLIC_LICENSE}|lppl){_version_pattern('1.3')}[abc]?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope {_PUBLIC_LICENSE}|zpl){_version_pattern('2.1')}"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl){_version_pattern('2.0')}",
    ),
    ("php-3.01", "php", f"php{_OPTIONAL_LICENSE} (?:version |v ?)?3 01"),
    ("python-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("bsl-1.0", "boost bsl", f"(?:boost software {_LICENSE}|bsl 1 0)"),
    ("busl-1.1", "business busl", f"(?:business source {_LICENSE}|busl 1 1)"),
    ("sspl-1.0", "server sspl", f"(?:server side {_PUBLIC_LICENSE}|sspl)"),
    ("elastic-2.0", "elastic", f"elastic(?: {_LICENSE}{_version_pattern('2.0')}| 2 0)"),
    ("fsl-1.1", "functional fsl", f"(?:functional source {_LICENSE}|fsl 1 1)"),
    ("rsal", "redis", f"redis source available {_LICENSE}"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-strict", "polyform", "polyform strict"),
    ("prosperity", "prosperity", f"prosperity {_PUBLIC_LICENSE}"),
    ("parity", "parity", f"parity {_PUBLIC_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("blueoak-1.0.0", "oak blueoak", f"(?:blue oak model {_LICENSE}|blueoak 1 0 0)"),
    ("upl-1.0", "permissive upl", f"(?:universal permissive {_LICENSE}|upl 1 0)"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan ?psl|mulan permissive software {_LICENSE})",
    ),
    ("ms-pl", "microsoft pl", f"(?:microsoft {_PUBLIC_LICENSE}|ms pl)"),
    ("ms-rl", "microsoft rl", f"(?:microsoft reciprocal {_LICENSE}|ms rl)"),
    (
        "cpal-1.0",
        "attribution cpal",
        f"(?:common public attribution {_LICENSE}|cpal 1 0)",
    ),
    ("cpl-1.0", "common cpl", f"(?:common {_PUBLIC_LICENSE}|cpl 1 0)"),
    ("ipl-1.0", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("spl-1.0", "sun", f"sun {_PUBLIC_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("qpl-1.0", "q qpl", f"(?:q {_PUBLIC_LICENSE}|qpl 1 0)"),
    ("lpl", "lucent", f"lucent {_PUBLIC_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC_LICENSE}"),
    ("rpsl-1.0", "realnetworks", f"realnetworks public source {_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC_LICENSE}"),
    ("oldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("ngpl", "nethack", f"nethack general {_PUBLIC_LICENSE}"),
    ("aladdin", "aladdin", f"aladdin free {_PUBLIC_LICENSE}"),
    ("apl-1.0", "adaptive", f"adaptive {_PUBLIC_LICENSE}"),
    ("watcom-1.0", "watcom", f"open watcom {_PUBLIC_LICENSE}"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cpol-1.02", "project cpol", f"(?:code project open {_LICENSE}|cpol 1 02)"),
    ("efl-2.0", "eiffel", f"eiffel forum {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("nokia", "nokia", f"nokia open source {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa(?: open source)? {_LICENSE}"),
    ("isc", "isc", f"(?:isc {_LICENSE}|(?:licen[cs]e|identifier) isc)"),
    ("zlib", "zlib", f"(?:zlib(?: libpng)? {_LICENSE}|identifier zlib)"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("tcl", "tcl", f"tcl(?: tk)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat(?: public)? {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("ftl", "freetype", f"freetype(?: project)? {_LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group {_LICENSE}"),
    ("info-zip", "zip", f"info zip {_LICENSE}"),
    ("sendmail", "sendmail", f"sendmail {_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("unlicense", "unlicense", "(?:the unlicense|unlicense org|identifier unlicense)"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"(?:beerware|beer ware {_LICENSE})"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("bitstream-vera", "bitstream", f"bitstream vera(?: fonts?)? {_LICENSE}"),
    (
        "odbl-1.0",
        "database odbl",
        f"(?:(?:open data commons )?open database {_LICENSE}|odbl)",
    ),
    ("odc-by-1.0", "commons odc", "(?:open data commons attribution|odc by)"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"(?:(?:open data commons )?public domain dedication and {_LICENSE}|pddl 1 0)",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("c-uda-1.0", "computational", "computational use of data agreement"),
    ("o-uda-1.0", "agreement", "open use of data agreement"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?){_version_pattern('3.0')}",
    ),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("etalab-2.0", "ouverte etalab", "(?:licence ouverte|etalab 2 0)"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:[^ ]+ )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland (?:[^ ]+ )?zero"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("iodl", "italian", f"italian open data {_LICENSE}"),
    ("lal", "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("dsl", "science", f"design science {_LICENSE}"),
    ("arxiv", "arxiv", f"arxiv(?: org)? (?:perpetual )?non exclusive {_LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
    ("openrail-m", "creativeml", "creativeml open ?rail(?: m)?"),
    ("bigscience-rail", "bigscience", "bigscience (?:bloom )?(?:open ?)?rail"),
    ("bigcode-openrail", "bigcode", "bigcode open ?rail"),
    ("llama-community", "llama", f"llama (?:[0-9]+ ){{0,2}}community {_LICENSE}"),
)

_FAMILY_RULES = (
    ("agpl", "affero agpl", _AGPL),
    ("lgpl", "general lgpl", _LGPL),
    ("gpl", "general gpl", _GPL),
    ("gpl", "gnu", f"gnu {_PUBLIC_LICENSE}"),
    (
        "gpl",
        "gnu",
        "(?:licence publique générale gnu|licencia pública general (?:de )?gnu)",
    ),
    ("gfdl", "documentation gfdl", _GFDL),
    ("apache", "apache", f"apache(?: software)? {_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}d?"),
    ("mit", "mit", f"mit (?:style|like) {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl)",
    ),
    ("eupl", "union eupl", f"(?:european union {_PUBLIC_LICENSE}|eupl)"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("creative-commons", "creative", "creative commons"),
    ("open-data-commons", "commons", "open data commons"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "(?:gemeinfrei|dans le domaine public|de dominio público)",
    ),
    ("crown-copyright", "crown", "crown copyright"),
    ("eula", "agreement eula", f"(?:end user {_LICENSE} agreement|eula)"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "(?:todos los derechos reservados|todos os direitos reservados)",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

_HINT_RULES = (
    ("copyright-notice", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("personal-use-only", "personal", "for personal use only"),
    (
        "no-redistribution",
        "redistribute redistribution",
        "(?:do not redistribute|not for redistribution)",
    ),
    (
        "by-permission",
        "permission",
        "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission",
    ),
    ("dual-license", "dual", f"dual {_LICENSE}d?"),
    ("freeware", "freeware", "(?:is|as) freeware"),
    ("shareware", "shareware", "(?:is|as) shareware"),
    ("open-source", "source", f"open source (?:{_LICENSE}|software)"),
)

_RULES_BY_PRIORITY = {
    DENIAL: _DENIAL_RULES,
    WORDING: _WORDING_RULES,
    NAME: _NAME_RULES,
    FAMILY: _FAMILY_RULES,
    HINT: _HINT_RULES,
}

RULES = tuple(
    Rule(label, tuple(keywords.split()), pattern, priority)
    for priority, entries in _RULES_BY_PRIORITY.items()
    for label, keywords, pattern in entries
)

# Phrases that are always reported regardless of context, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
