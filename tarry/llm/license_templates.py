"""Notice templates for detecting common licenses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One variant of a license notice.

    Attributes:
        license: The SPDX identifier, if one exists.
        family: Groups licenses whose notices differ by only a few words, such as the version.
        category: One of `CATEGORIES`.
        text: The notice text. Matching ignores case and punctuation.
    """

    license: str
    family: str
    category: str
    text: str


def _build_templates(
    license: str, family: str, category: str, *texts: str
) -> list[LicenseTemplate]:
    notices = (*texts, f"License-Identifier: {license}")
    return [LicenseTemplate(license, family, category, text) for text in notices]


def _build_gnu_templates(
    short_name: str, name: str, version: str
) -> list[LicenseTemplate]:
    return _build_templates(
        f"{short_name}-{float(version)}",
        "GNU",
        "copyleft",
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation,"
        f" either version {version} of the License",
    )


def _build_creative_commons_templates(
    code: str, name: str, category: str, version: str
) -> list[LicenseTemplate]:
    return _build_templates(
        f"CC-{code}-{version}",
        "CC",
        category,
        f"CC {code} {version}",
        f"Creative Commons {name} {version}",
        f"creativecommons.org/licenses/{code}/{version}",
    )


# Creative Commons licenses as (code, name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)

# Standard license notices, plus the opening words of licenses that are usually included in full.
TEMPLATES = (
    *_build_templates(
        "Apache-2.0",
        "Apache",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    *_build_templates("BSD-2-Clause", "BSD", "permissive", "BSD 2-Clause License"),
    *_build_templates(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    LicenseTemplate(
        "BSD",
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    *_build_templates(
        "BSL-1.0", "Boost", "permissive", "Boost Software License, Version 1.0"
    ),
    *_build_templates(
        "CC0-1.0",
        "CC",
        "public-domain",
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    *(
        template
        for variant in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(*variant, version)
    ),
    *_build_templates("EPL-2.0", "EPL", "copyleft", "Eclipse Public License 2.0"),
    *_build_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_build_gnu_templates("GPL", "General Public License", "2"),
    *_build_gnu_templates("GPL", "General Public License", "3"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_build_templates(
        "ISC",
        "ISC",
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    *_build_templates(
        "MIT",
        "MIT",
        "permissive",
        "under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    *_build_templates(
        "MPL-2.0",
        "MPL",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    *_build_templates(
        "Unlicense",
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "All-Rights-Reserved", "Reserved", "proprietary", "All rights reserved"
    ),
)
