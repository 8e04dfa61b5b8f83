"""Standard notice templates for common licenses, labeled with SPDX identifiers.

Words in braces distinguish a notice from similar ones and are all required for a match.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class Notice(NamedTuple):
    """A notice template with its license identifier and category."""

    license: str
    category: str
    text: str


# Licenses declared by name, as (SPDX identifier, category, common names).
_NAMED_LICENSES = [
    ("CC0-1.0", "public-domain", ["{CC0} 1.0"]),
    ("MIT", "permissive", ["the {MIT} License"]),
    ("ISC", "permissive", ["the {ISC} License"]),
    ("BSD-2-Clause", "permissive", ["the {BSD 2}-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the {BSD 3}-Clause License"]),
    (
        "Apache-2.0",
        "permissive",
        ["the {Apache} License, Version {2}.0", "{Apache 2}.0"],
    ),
    ("MPL-2.0", "copyleft", ["the {Mozilla} Public License, Version {2}.0"]),
    (
        "GPL-2.0",
        "copyleft",
        ["the GNU {General Public} License, version {2}", "the {GPLv2}"],
    ),
    (
        "GPL-3.0",
        "copyleft",
        ["the GNU {General Public} License, version {3}", "the {GPLv3}"],
    ),
    (
        "LGPL-2.1",
        "copyleft",
        ["the GNU {Lesser General} Public License, version {2.1}"],
    ),
    ("LGPL-3.0", "copyleft", ["the GNU {Lesser General} Public License, version {3}"]),
    ("AGPL-3.0", "copyleft", ["the GNU {Affero} General Public License, version {3}"]),
]
# Creative Commons licenses, as (abbreviation, category, full name).
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
]
_NAMED_LICENSES += [
    (
        f"CC-{short}-{v}",
        category,
        [f"{{CC {short} {v}}}", f"Creative {{Commons {long} {v}}}"],
    )
    for short, category, long in _CREATIVE_COMMONS_LICENSES
    for v in ("3.0", "4.0")
]
_VERBS = ("Licensed", "Released", "Distributed", "Available")

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {%s Public} License as published by the Free Software Foundation, either version {%s} of"
    " the License, or (at your option) any later version."
)
_BSD_CLAUSES = (
    "{Redistribution} and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code must"
    " retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_THIRD_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " {endorse} or promote products derived from this software without specific prior written"
    " permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, {sublicense}, and/or sell copies of the Software"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without {fee} is hereby granted, provided that the above copyright notice and this permission"
    " notice appear in all copies."
)
_MPL_HEADER = "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0."
_UNLICENSE = "This is free and {unencumbered} software released into the public domain."

NOTICES = (
    *(
        Notice(license, category, f"{verb} under {name}")
        for license, category, names in _NAMED_LICENSES
        for name in names
        for verb in _VERBS
    ),
    *(
        Notice(license, category, f"{{SPDX}}-License-Identifier: {{{license}}}")
        for license, category, _ in _NAMED_LICENSES
    ),
    Notice("Unlicense", "public-domain", _UNLICENSE),
    Notice("MIT", "permissive", _MIT_GRANT),
    Notice("ISC", "permissive", _ISC_GRANT),
    Notice("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    Notice("BSD-3-Clause", "permissive", _BSD_CLAUSES + _BSD_THIRD_CLAUSE),
    Notice("MPL-2.0", "copyleft", _MPL_HEADER),
    Notice("GPL-2.0", "copyleft", _GNU_HEADER % ("General", "2")),
    Notice("GPL-3.0", "copyleft", _GNU_HEADER % ("General", "3")),
    Notice("LGPL-2.1", "copyleft", _GNU_HEADER % ("Lesser General", "2.1")),
    Notice("LGPL-3.0", "copyleft", _GNU_HEADER % ("Lesser General", "3")),
    Notice("AGPL-3.0", "copyleft", _GNU_HEADER % ("Affero General", "3")),
    Notice("LicenseRef-All-Rights-Reserved", "proprietary", "{All rights reserved}"),
)
