"""Notice templates and usage categories for common licenses."""

from typing import NamedTuple

# Permitted uses of a text in a corpus, from least to most restrictive. A grant is "unclear" if it
# was modified or combined with unknown terms and needs manual review.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unclear",
    "no_derivatives",
    "noncommercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A license notice template. A match must contain its distinguishing ``key`` phrase."""

    license: str
    usage: str
    key: str
    text: str


# Software licenses as (SPDX identifier, usage, names used in one-line notices).
_SOFTWARE_NAMES = (
    ("MIT", "permissive", ("MIT License",)),
    ("ISC", "permissive", ("ISC License",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License",)),
    ("Apache-2.0", "permissive", ("Apache License, Version 2.0", "Apache 2.0")),
    ("MPL-2.0", "copyleft", ("Mozilla Public License 2.0", "MPL 2.0")),
)

# GNU licenses as (short name, full name, versions).
_GNU_FAMILIES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)

# Creative Commons licenses as (short name, usage, full name).
_CREATIVE_COMMONS_NAMES = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "noncommercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "noncommercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "noncommercial", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# GNU licenses that use the standard header below, as (SPDX identifier, name, version).
_GNU_NAMES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_KEY = "GNU {} Public License as published by the Free Software Foundation, either version {}"
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    f"the {_GNU_KEY} of the License, or (at your option) any later version."
)

# Official grant paragraphs for licenses that are quoted in full.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
_ALL_RIGHTS_RESERVED = "All rights reserved"


def _build_name_templates(
    family: str,
    usage: str,
    name: str,
    versions: tuple[str, ...],
    prefix: str = "Licensed under",
) -> list[LicenseTemplate]:
    """Build a one-line notice template for each version of a license, plus an unversioned one."""
    keys = {f"{family}-{float(version)}": f"{name} {version}" for version in versions}
    keys[family] = name
    return [
        LicenseTemplate(spdx_id, usage, key, f"{prefix} {key}")
        for spdx_id, key in keys.items()
    ]


_NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, usage, name, f"Licensed under the {name}")
        for spdx_id, usage, names in _SOFTWARE_NAMES
        for name in names
    ),
    *(
        template
        for short_name, full_name, versions in _GNU_FAMILIES
        for name in (short_name, f"GNU {short_name}", full_name)
        for prefix in ("Licensed under", "Licensed under the terms of the")
        for template in _build_name_templates(
            short_name, "copyleft", name, versions, prefix
        )
    ),
    *(
        template
        for short_name, usage, full_name in _CREATIVE_COMMONS_NAMES
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for template in _build_name_templates(
            f"CC-{short_name}", usage, name, _CREATIVE_COMMONS_VERSIONS
        )
    ),
    *(
        LicenseTemplate(
            spdx_id, "copyleft", _GNU_KEY.format(*fields), _GNU_HEADER.format(*fields)
        )
        for spdx_id, *fields in _GNU_NAMES
    ),
    LicenseTemplate("MIT", "permissive", "hereby granted, free of charge", _MIT_GRANT),
    LicenseTemplate(
        "ISC", "permissive", "with or without fee is hereby granted", _ISC_GRANT
    ),
    LicenseTemplate(
        "BSD-2-Clause", "permissive", "are permitted provided that", _BSD_GRANT
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "endorse or promote",
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate(
        "Unlicense", "public_domain", "into the public domain", _UNLICENSE_GRANT
    ),
    LicenseTemplate(
        "CC0-1.0", "public_domain", "CC0 1.0", "Licensed under CC0 1.0 Universal"
    ),
    LicenseTemplate(
        "All-Rights-Reserved", "reserved", _ALL_RIGHTS_RESERVED, _ALL_RIGHTS_RESERVED
    ),
)

# SPDX tags for the licenses above. Source files use these in place of a notice.
_SPDX_TEMPLATES = {
    name: LicenseTemplate(
        name, usage, f"Identifier: {name}", f"SPDX-License-Identifier: {name}"
    )
    for name, usage, _, _ in _NOTICE_TEMPLATES
    if usage != "reserved"
}

TEMPLATES = (*_NOTICE_TEMPLATES, *_SPDX_TEMPLATES.values())

# Every license notice contains at least one of these word stems.
LICENSE_KEYWORDS = (
    *("licen", "rights", "permission", "redistribut", "domain", "commons"),
    *("cc by", "cc0", "gpl", "gfdl", "apache"),
)

# Words that negate a grant.
NEGATIONS = ("not", "never", "isn", "aren", "cannot")

# Maps spelling variants to their canonical form.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "noderivs": "noderivatives",
    "noderivativeworks": "noderivatives",
}

# Words treated as synonyms of "licensed" when they precede "under" in a one-line notice.
OPENING_VERBS = (
    "released",
    "available",
    "distributed",
    "published",
    "provided",
    "shared",
    "used",
)

# Words that can be added, removed or replaced with a name without changing what a grant permits.
IGNORABLE_WORDS = frozenset(
    "a an the this its of and or terms licensed under license version international unported "
    "universal software program copyright holder 1 2 3".split()
)

# Words that narrow a grant when added to it.
LIMITING_WORDS = frozenset(
    "only solely except excluding unless prohibited forbidden".split()
)

# Regex patterns for restrictive phrases in or near a grant, matched against lowercase words.
RESTRICTIONS = {
    "noncommercial": (
        r"(?<!commercial or )(?<!commercial and )noncommercial",
        r"(no|not|never)( \w+){0,4} (commercial|commercially|sale|resale|sold)",
        r"commercial( \w+){0,3} (prohibited|forbidden|not|requires)",
        r"(personal|private|educational|academic|research|evaluation)( \w+){0,2} only",
        r"commons clause",
    ),
    "no_derivatives": (
        r"noderivatives",
        r"(no|not|never)( be)? (modif|alter|adapt)\w*",
    ),
}
