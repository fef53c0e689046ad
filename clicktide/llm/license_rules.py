"""Sentence patterns and ordered matching rules for detecting common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Every rule below requires a sentence that contains at least one of these keywords.
CUES = (
    "licen",
    "under",
    "reserved",
    "permission",
    "redistribution",
    "domain",
    "commons",
)


class License(NamedTuple):
    terms: str
    other_names: tuple[str, ...] = ()


class Rule(NamedTuple):
    """Matches a license when the listed sentences occur in order."""

    license: str
    sentences: tuple[str, ...]


_GNU_LICENSE_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

_BY_FSF = "as published by the Free Software Foundation"
_GFDL = "GNU Free Documentation License"
_GFDL_DATES = {"1.2": "November 2002", "1.3": "3 November 2008"}

_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "non_commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non_commercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "non_commercial"),
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Keyed by SPDX identifier.
LICENSES = {
    "0BSD": License("permissive", ("Zero-Clause BSD",)),
    "Apache-2.0": License("permissive", ("Apache Software License 2.0",)),
    "BSD-2-Clause": License("permissive", ("2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": License("permissive", ("3-Clause BSD", "New BSD")),
    "BSD-4-Clause": License("permissive", ("4-Clause BSD", "Original BSD")),
    "BSL-1.0": License("permissive", ("Boost Software License 1.0",)),
    "CC0-1.0": License("public_domain", ("CC0", "CC0 1.0 Universal")),
    "EPL-2.0": License("copyleft", ("Eclipse Public License 2.0",)),
    "ISC": License("permissive"),
    "MIT": License("permissive"),
    "MPL-1.1": License("copyleft", ("Mozilla Public License 1.1",)),
    "MPL-2.0": License("copyleft", ("Mozilla Public License 2.0",)),
    "PSF-2.0": License("permissive", ("Python Software Foundation License 2",)),
    "Unlicense": License("public_domain"),
    "Zlib": License("permissive"),
    **{
        f"GFDL-{version}": License("copyleft", (f"{_GFDL} {version}",))
        for version in _GFDL_DATES
    },
    **{
        name: License("copyleft", (f"{title} {version}", f"GNU {name}"))
        for name, (title, version, _) in _GNU_LICENSE_TITLES.items()
    },
    **{
        f"CC-{code}-{version}": License(terms, (f"Creative Commons {title} {version}",))
        for code, (title, terms) in _CREATIVE_COMMONS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    },
    ALL_RIGHTS_RESERVED: License("reserved"),
}

# Maps each sentence id to its wording variants, taken from the published license texts.
SENTENCES: dict[str, list[str]] = {
    "reserved": ["All rights reserved."],
    "apache_compliance": [
        "you may not use this file except in compliance with the License."
    ],
    "apache_foundation": [
        'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");'
    ],
    "apache_title": ["Apache License Version 2.0, January 2004"],
    "boost_title": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "bsd_grant": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ],
    "bsd_source": [
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."
    ],
    "bsd_binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution."
    ],
    "bsd_advertising": [
        "All advertising materials mentioning features or use of this software must display the "
        f"following {spelling}:"
        for spelling in ("acknowledgement", "acknowledgment")
    ],
    "bsd_endorsement": [
        f"{prefix} be used to endorse or promote products derived from this software without "
        "specific prior written permission."
        for prefix in (
            *(
                f"Neither the name of the holder nor the names of {determiner} contributors may"
                for determiner in ("its", "any", "the", "their")
            ),
            "The name of the author may not",
            "The names of the authors may not",
            "The names of its contributors may not",
        )
    ],
    "bsd_zero_grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted."
    ],
    "cc0_title": ["Creative Commons Legal Code CC0 1.0 Universal"],
    "isc_grant": [
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose "
        "with or without fee is hereby granted, provided that the above copyright notice and "
        "this permission notice appear in all copies."
        for conjunction in ("and", "and/or")
    ],
    "mit_grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ],
    "mit_condition": [
        "The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software."
    ],
    "mpl_header": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "mpl_old_header": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 "
        '(the "License");'
    ],
    "psf_title": ["Python Software Foundation License Version 2"],
    "unlicense_grant": [
        "This is free and unencumbered software released into the public domain."
    ],
    "zlib_grant": [
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions:"
    ],
    "zlib_origin": ["The origin of this software must not be misrepresented;"],
    **{
        f"gfdl:{version}": [
            f"{_GFDL} Version {version}, {date}",
            "Permission is granted to copy, distribute and/or modify this document under the "
            f"terms of the {_GFDL}, Version {version} or any later version published by the Free "
            "Software Foundation;",
        ]
        for version, date in _GFDL_DATES.items()
    },
    "gnu_free": [
        f"This {work} is free software" for work in ("program", "library", "file")
    ],
    **{
        f"grant:{name}": [
            f"you can redistribute it and/or modify it under the terms of the {title} {suffix}."
            for suffix in (
                f"{_BY_FSF}, either version {version} of the License, or (at your option) any "
                "later version",
                f"{_BY_FSF}, either version {version}, or (at your option) any later version",
                f"{_BY_FSF}, version {version} of the License",
                f"{_BY_FSF}, version {version}",
                f"version {version} {_BY_FSF}",
            )
        ]
        for name, (title, version, _) in _GNU_LICENSE_TITLES.items()
    },
    **{
        f"title:{name}": [f"{title} Version {version}, {date}"]
        for name, (title, version, date) in _GNU_LICENSE_TITLES.items()
    },
    **{
        f"notice:{name}": [
            f"Licensed under {alias}" for alias in (name, *license.other_names)
        ]
        for name, license in LICENSES.items()
    },
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")

# License grants, which often follow a copyright line containing "All rights reserved".
_GRANTS = [
    Rule("BSD-4-Clause", (*_BSD, "bsd_advertising")),
    Rule("BSD-3-Clause", (*_BSD, "bsd_endorsement")),
    Rule("BSD-2-Clause", _BSD),
    Rule("0BSD", ("bsd_zero_grant",)),
    Rule("Apache-2.0", ("notice:Apache-2.0", "apache_compliance")),
    Rule("Apache-2.0", ("apache_foundation", "apache_compliance")),
    Rule("MIT", ("mit_grant", "mit_condition")),
    Rule("ISC", ("isc_grant",)),
    Rule("MPL-1.1", ("mpl_old_header",)),
    Rule("MPL-2.0", ("mpl_header",)),
    Rule("Zlib", ("zlib_grant", "zlib_origin")),
    *(Rule(name, ("gnu_free", f"grant:{name}")) for name in _GNU_LICENSE_TITLES),
]

# Earlier rules consume the sentences they match, so BSD-3-Clause does not also match as
# BSD-2-Clause, and an "All rights reserved" preceding a grant is not reported separately.
RULES = [
    *(
        Rule(name, (*prefix, *rest))
        for name, rest in _GRANTS
        for prefix in (["reserved"], [])
    ),
    Rule("Apache-2.0", ("apache_title",)),
    Rule("BSL-1.0", ("boost_title",)),
    Rule("CC0-1.0", ("cc0_title",)),
    Rule("PSF-2.0", ("psf_title",)),
    Rule("Unlicense", ("unlicense_grant",)),
    *(Rule(f"GFDL-{version}", (f"gfdl:{version}",)) for version in _GFDL_DATES),
    *(Rule(name, (f"title:{name}",)) for name in _GNU_LICENSE_TITLES),
    *(Rule(name, (f"notice:{name}",)) for name in LICENSES),
    Rule(ALL_RIGHTS_RESERVED, ("reserved",)),
]
