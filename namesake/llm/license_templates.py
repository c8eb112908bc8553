"""Default licence templates for :mod:`namesake.llm.licenses`."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    """An SPDX identifier."""
    text: str


# GNU licences as (identifier, name, version).
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
# Creative Commons licence names keyed by code, and the supported versions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
# BSD licence clauses, with placeholders for numbers or bullets. BSD-3-Clause appends the third clause.
_BSD_TEXT = (
    "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: {} Redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer. {} Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
# Standard notices and common one-line statements for other widely used licences.
_OTHER_LICENSES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        *(_BSD_TEXT.format(*markers) for markers in ("12", "**")),
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        *(
            f"{_BSD_TEXT} {_BSD_THIRD_CLAUSE}".format(*markers)
            for markers in ("123", "***")
        ),
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}


def _generate_templates() -> Iterator[Template]:
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved")
    gnu_notices = {
        identifier: (
            f"{name}, version {version}",
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License",
        )
        for identifier, name, version in _GNU_LICENSES
    }
    for identifier, texts in (gnu_notices | _OTHER_LICENSES).items():
        yield from (
            Template(identifier, text)
            for text in (*texts, f"SPDX-License-Identifier: {identifier}")
        )
    for (code, name), version in itertools.product(
        _CREATIVE_COMMONS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        for text in (
            f"CC {code}",
            f"Creative Commons {name}",
            f"creativecommons.org/licenses/{code}",
        ):
            yield Template(f"CC-{code}-{version}", f"{text} {version}")


TEMPLATES = tuple(_generate_templates())
