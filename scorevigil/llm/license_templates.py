"""License names and standard notices used as templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies a license. Square brackets mark its required key phrases.

    ``base`` marks the generic name of a license family, as opposed to a notice or a specific version.
    """

    label: str
    wording: str
    base: bool = False


# Four license family names, followed by excerpts from the notices published by the license stewards.
TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]", base=True),
    LicenseTemplate("apache", "[Apache License]", base=True),
    LicenseTemplate("cc-by", "[CC BY]", base=True),
    LicenseTemplate("mit", "[MIT License]", base=True),
    LicenseTemplate("gpl-2.0", "[GNU General Public License], [version 2]"),
    LicenseTemplate("gpl-3.0", "[GNU General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published by "
        "the Free Software Foundation; either [version 2] of the License, or (at your option) any later version",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published by "
        "the Free Software Foundation, either [version 3] of the License, or (at your option) any later version",
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate("gfdl", "[GNU Free Documentation License]"),
    LicenseTemplate("apache-2.0", "[Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived from this software "
        "without specific [prior written permission]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, [provided that] the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate("mpl-2.0", "[Mozilla Public License], v. [2.0]"),
    LicenseTemplate("epl", "[Eclipse Public License]"),
    LicenseTemplate("bsl-1.0", "[Boost Software License], Version [1.0]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nc-sa", "[CC BY-NC-SA]"),
    LicenseTemplate("cc-by-nc-nd", "[CC BY-NC-ND]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)
