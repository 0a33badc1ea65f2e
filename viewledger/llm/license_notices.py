"""Templates for license detection: common short declarations and standard notices.

Licenses are named by SPDX identifier where one exists. Matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_STATIC_NOTICES = {
    "All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", _BSD],
    "BSD-3-Clause": ["BSD 3-Clause License", f"{_BSD} {_BSD_THIRD_CLAUSE}"],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
_GNU_LICENSES = [
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
]
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _generate_family_notices() -> Iterator[tuple[str, list[str]]]:
    for family, qualifier, version in _GNU_LICENSES:
        title = f"GNU {qualifier} General Public License"
        header = (
            f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free "
            f"Software Foundation, either version {version} of the License"
        )
        yield f"{family}-{float(version)}", [
            f"{title}, version {version}",
            f"{title} v{version}",
            header,
        ]
    for kind in _CC_KINDS:
        full_name = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        for version in ("3.0", "4.0"):
            yield f"CC-{kind}-{version}", [
                f"CC {kind} {version}",
                f"Creative Commons {full_name} {version}",
            ]


NOTICES = [
    (name, template)
    for name, templates in (_STATIC_NOTICES | dict(_generate_family_notices())).items()
    for template in (*templates, f"SPDX-License-Identifier: {name}")
]
