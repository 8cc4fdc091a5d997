"""Text templates used to train the licence classifier and to confirm its predictions."""

# Standard short notices and characteristic sentences from the published licence texts, by licence family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
        "Use of this source code is governed by a BSD-style license",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "You should have received a copy of the GNU General Public License",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is in the public domain",
        "has been dedicated to the public domain",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Licence names that follow "under" in a grant such as "released under ...", by family.
NAMES = {
    "Apache": (
        "the Apache License",
        "the Apache 2.0 license",
        "Apache-2.0",
        "the Apache Software License",
    ),
    "MIT": (
        "the MIT License",
        "an MIT-style license",
        "the Expat License",
        "MIT license",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "the New BSD License",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License", "the MPL 2.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL license",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX identifiers of the common licences in each family.
SPDX_IDS = {
    "Apache": ("Apache-2.0",),
    "MIT": ("MIT",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Boilerplate that surrounds notices of every family, so it must not count as evidence for any of them.
NOTICE_PREFIXES = (
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This program is free software",
    "The text is available",
    "Copyright (c) 2020 the authors",
)
NOTICE_SUFFIXES = (
    "version 2",
    "version 3 or later",
    "4.0 International License",
    "see the LICENSE file for details",
)

# Synthetic sentences that share vocabulary with notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "The restaurant is licensed under state law to sell wine",
    "A fishing license is required under the new rules",
    "The suspect was released under the terms of the agreement",
    "The study at MIT was published under the title of the grant",
    "The Apache web server is running under version 2.0 of the system",
    "The general public may obtain a copy of the report free of charge",
    "The gnu and the lesser kudu graze under the trees",
    "Human rights are not reserved for the few, and all seats are free",
    "The creative work of the commons needs attribution",
    "The domain is open to the public without written permission",
    "BSD systems ship the source code in binary form too",
    "Licensed under the Example Community License",
    "SPDX-License-Identifier: NOASSERTION",
)


def templates() -> list[tuple[str, str]]:
    """Return all templates as ``(family, text)`` pairs."""
    formats = (
        (NOTICES, "{}"),
        (NAMES, "under {}"),
        (NAMES, "terms of {}"),
        (SPDX_IDS, "SPDX-License-Identifier: {}"),
    )
    return [
        (family, fmt.format(text))
        for table, fmt in formats
        for family, texts in table.items()
        for text in texts
    ]
